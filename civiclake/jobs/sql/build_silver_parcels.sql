-- Uses: parcel_candidates
SELECT chosen['parcel_id'].text AS parcel_id,
       chosen['owner_name'].text AS owner_name,
       chosen['property_address'].text AS property_address,
       upper(trim(chosen['property_city'].text, ' ')) AS property_city,
       chosen['property_state'].text AS property_state,
       chosen['property_zip_code'].text AS property_zip_code,
       chosen['land_use_description'].text AS land_use_description,
       chosen['total_appraised_value'].number AS total_appraised_value,
       chosen['land_appraised_value'].number AS land_appraised_value,
       chosen['improvement_appraised_value'].number AS improvement_appraised_value,
       chosen['acres'].number AS acres,
       chosen['sale_price'].number AS sale_price,
       source_file_name, loaded_at
FROM (
    SELECT source_file_name, loaded_at, feature_index,
           map_from_entries(list((column_name, candidates[1]))) AS chosen
    FROM parcel_candidates
    GROUP BY ALL
)
