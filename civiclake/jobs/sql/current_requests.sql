-- The latest row of every request.
SELECT *
FROM request_records
WHERE trim(request_id, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY source_file_name DESC, request_type DESC, subrequest_type DESC, status DESC,
             city DESC, address DESC, council_district DESC, latitude DESC, longitude DESC,
             date_time_opened DESC, date_time_closed DESC, loaded_at DESC
) = 1
