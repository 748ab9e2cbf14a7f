-- Each request's status in each file, next to its status in the file before.
SELECT *, lag(status) OVER (PARTITION BY request_id ORDER BY source_file_name) AS previous_status
FROM (
    SELECT request_id, source_file_name, max(upper(trim(status, ' '))) AS status
    FROM request_records
    WHERE trim(request_id, ' ') <> '' AND trim(status, ' ') <> ''
    GROUP BY ALL
)
