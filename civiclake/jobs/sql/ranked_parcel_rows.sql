-- Every parcel row with an id, its snapshot time, and its rank from the parcel's latest row.
SELECT *,
       try_strptime(regexp_extract(source_file_name, '\d{8}_\d{6}'), '%Y%m%d_%H%M%S')
           AS snapshot_at,
       row_number() OVER (
           PARTITION BY parcel_id
           ORDER BY source_file_name DESC, owner_name DESC, property_address DESC,
                    property_city DESC, property_state DESC, property_zip_code DESC,
                    land_use_description DESC, total_appraised_value DESC,
                    land_appraised_value DESC, improvement_appraised_value DESC, acres DESC,
                    sale_price DESC, loaded_at DESC
       ) AS recency,
       nullif(upper(trim(property_city, ' ')), '') AS city_key,
       regexp_replace(city_key, ' +', ' ', 'g') AS place_city,
       nullif(regexp_replace(upper(trim(property_address, ' ')), ' +', ' ', 'g'), '')
           AS place_address
FROM parcel_records
WHERE trim(parcel_id, ' ') <> ''
