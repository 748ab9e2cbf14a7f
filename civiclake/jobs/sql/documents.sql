-- Every archived file of every feed, with its JSON; null if the text is not JSON.
SELECT feed, source_file_name, loaded_at, raw_data, TRY_CAST(raw_data AS JSON) AS document
FROM (
    SELECT 'requests' AS feed, * FROM raw_requests
    UNION ALL SELECT 'parcels', * FROM raw_parcels
    UNION ALL SELECT 'facilities', * FROM raw_facilities
)
