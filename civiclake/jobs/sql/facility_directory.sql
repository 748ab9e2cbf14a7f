-- Uses: features
WITH listings AS (
    SELECT *, attributes ->> 'GLOBALID' AS facility_id,
           [CASE WHEN json_type(feature, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN (feature ->> path)::DOUBLE END
            FOR path IN ['$.geometry.x', '$.geometry.y', '$.attributes.last_edited_date']]
               AS numbers
    FROM features
    WHERE feed = 'facilities' AND trim(facility_id, ' ') <> ''
)
SELECT facility_id,
       nullif(trim(attributes ->> 'FacilityName', ' '), '') AS facility_name,
       nullif(trim(attributes ->> 'Address', ' '), '') AS address,
       nullif(upper(trim(attributes ->> 'City', ' ')), '') AS city,
       nullif(trim(attributes ->> 'ZipCode', ' '), '') AS zip_code,
       numbers[1] AS x, numbers[2] AS y,
       CASE WHEN numbers[3] % 1 = 0 AND numbers[3] BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(numbers[3]::BIGINT) END AS last_edited_at,
       count(DISTINCT source_file_name) OVER (PARTITION BY facility_id) AS snapshots,
       source_file_name = (SELECT max(source_file_name) FROM raw_facilities) AS still_listed
FROM listings
QUALIFY row_number() OVER (
    PARTITION BY facility_id ORDER BY source_file_name DESC, feature_index DESC
) = 1
