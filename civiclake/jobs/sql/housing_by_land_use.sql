SELECT land_use_description, count(*) AS total_properties,
       avg(total_appraised_value) AS average_appraised_value,
       min(total_appraised_value) AS minimum_appraised_value,
       max(total_appraised_value) AS maximum_appraised_value
FROM parcel_records
GROUP BY ALL
HAVING trim(land_use_description, ' ') <> ''
