-- Uses: ranked_parcel_rows
WITH compared AS (
    SELECT parcel_id, recency, source_file_name, loaded_at, to_json(struct_pack(
        owner_name, property_address, property_city, property_state, property_zip_code,
        land_use_description, total_appraised_value := total_appraised_value + 0,
        land_appraised_value := land_appraised_value + 0,
        improvement_appraised_value := improvement_appraised_value + 0, acres := acres + 0,
        sale_price := sale_price + 0
    )) AS state
    FROM ranked_parcel_rows
), old_roll AS (
    FROM compared
    WHERE loaded_at < TIMESTAMP '2025-01-01'
    QUALIFY recency = min(recency) OVER (PARTITION BY parcel_id)
)
SELECT parcel_id, CASE WHEN old_roll.state IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       CASE WHEN old_roll.state IS NOT NULL THEN array_to_string(
           [name FOR name IN json_keys(new_roll.state)
            IF (old_roll.state ->> name) IS DISTINCT FROM (new_roll.state ->> name)], ','
       ) END AS changed_columns,
       old_roll.source_file_name AS old_file_name, new_roll.source_file_name AS new_file_name
FROM compared new_roll LEFT JOIN old_roll USING (parcel_id)
WHERE new_roll.recency = 1 AND old_roll.state IS DISTINCT FROM new_roll.state
