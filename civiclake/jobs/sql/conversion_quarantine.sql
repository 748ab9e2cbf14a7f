-- Uses: features, readable_values
SELECT source_file_name, feature_index, attribute, raw_value
FROM (
    SELECT *, attributes ->> attribute AS raw_value
    FROM (
        SELECT source_file_name, feature_index, attributes,
               unnest(['Latitude', 'Longitude', 'Date_Time_Opened', 'Date_Time_Closed'])
                   AS attribute
        FROM features
        WHERE feed = 'requests'
    )
)
LEFT JOIN readable_values ON text = raw_value
WHERE raw_value IS NOT NULL
  AND CASE WHEN attribute LIKE 'Date%' THEN time IS NULL ELSE number IS NULL END
