WITH files AS (
    SELECT feed, source_file_name, min(loaded_at)::DATE AS load_date, count(*) AS records,
           try_strptime(regexp_extract(source_file_name, '\d{8}_\d{6}'), '%Y%m%d_%H%M%S')::DATE
               AS snapshot_date
    FROM (
        SELECT 'requests' AS feed, source_file_name, loaded_at FROM request_records
        UNION ALL SELECT 'parcels', source_file_name, loaded_at FROM parcel_records
    )
    GROUP BY feed, source_file_name
)
SELECT feed, load_date, count(*) AS late_files, sum(records)::BIGINT AS late_records,
       min(snapshot_date) AS first_snapshot_date, max(snapshot_date) AS last_snapshot_date
FROM files
WHERE load_date - snapshot_date > 1
GROUP BY ALL
