SELECT table_name, record_id, sum(copies)::BIGINT AS occurrences, count(*) AS snapshots,
       max(copies) AS most_in_one_snapshot
FROM (
    SELECT 'request_records', request_id, source_file_name, count(*)
    FROM request_records GROUP BY ALL
    UNION ALL
    SELECT 'parcel_records', parcel_id, source_file_name, count(*) FROM parcel_records GROUP BY ALL
) AS per_file (table_name, record_id, source_file_name, copies)
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
