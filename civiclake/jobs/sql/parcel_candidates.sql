-- Per parcel record and column, the keys that hold a value, in order of preference.
-- Uses: features, readable_values, parcel_keys
SELECT source_file_name, loaded_at, feature_index, column_name,
       list({'key': key, 'text': given, 'number': number} ORDER BY preference)
           FILTER (given IS NOT NULL) AS candidates
FROM (
    SELECT source_file_name, loaded_at, feature_index, parcel_keys.*, attributes ->> key AS given
    FROM features, parcel_keys
    WHERE feed = 'parcels' AND has_attributes
)
LEFT JOIN readable_values ON text = given
GROUP BY ALL
