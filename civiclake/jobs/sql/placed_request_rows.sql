-- Every request row that has a place.
SELECT request_id, request_type, date_time_opened,
       regexp_replace(upper(trim(city, ' ')), ' +', ' ', 'g') AS place_city,
       regexp_replace(upper(trim(address, ' ')), ' +', ' ', 'g') AS place_address
FROM request_records
WHERE place_city <> '' AND place_address <> ''
