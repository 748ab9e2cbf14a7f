SELECT request_id, source_file_name, concat_ws(
    ',',
    CASE WHEN coalesce(trim(request_id, ' '), '') = '' THEN 'missing_id' END,
    CASE WHEN coalesce(trim(request_type, ' '), '') = '' THEN 'missing_type' END,
    CASE WHEN date_time_opened IS NULL OR date_time_opened < TIMESTAMP '2000-01-01'
              OR date_time_opened > loaded_at THEN 'bad_opened' END,
    CASE WHEN date_time_closed < date_time_opened THEN 'closed_before_opened' END,
    CASE WHEN latitude IS NULL AND longitude IS NULL THEN NULL
         WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
              AND NOT (latitude = 0 AND longitude = 0) THEN NULL
         ELSE 'bad_position' END
) AS reasons
FROM request_records
WHERE reasons <> ''
