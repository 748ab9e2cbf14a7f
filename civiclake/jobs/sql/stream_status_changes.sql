-- Uses: status_steps
SELECT request_id, count(*) AS snapshots,
       arg_min(status, source_file_name) AS first_status,
       arg_max(status, source_file_name) AS current_status,
       count(*) FILTER (status <> previous_status) AS status_changes,
       count(*) FILTER (status <> previous_status AND previous_status = 'CLOSED') AS reopenings
FROM status_steps
GROUP BY request_id
