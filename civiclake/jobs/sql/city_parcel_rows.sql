-- Every parcel row that names a city, with that city normalised.
SELECT * REPLACE (upper(trim(property_city, ' ')) AS property_city)
FROM parcel_records
WHERE trim(property_city, ' ') <> ''
