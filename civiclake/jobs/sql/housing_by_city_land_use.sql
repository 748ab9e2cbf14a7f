-- Uses: city_parcel_rows
SELECT property_city, land_use_description, count(*) AS total_properties,
       avg(total_appraised_value) AS average_appraised_value
FROM city_parcel_rows
GROUP BY ALL
HAVING trim(land_use_description, ' ') <> ''
