SELECT status, count(*) AS total_requests
FROM request_records
GROUP BY ALL
HAVING trim(status, ' ') <> ''
