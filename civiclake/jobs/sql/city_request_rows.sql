-- Every request row that names a city, with that city normalised.
SELECT * REPLACE (upper(trim(city, ' ')) AS city) FROM request_records WHERE trim(city, ' ') <> ''
