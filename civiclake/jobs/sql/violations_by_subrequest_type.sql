SELECT subrequest_type, count(*) AS total_requests
FROM request_records
WHERE contains(upper(request_type), 'PROPERTY VIOLATION')
GROUP BY ALL
HAVING trim(subrequest_type, ' ') <> ''
