-- Uses: status_steps
SELECT previous_status AS from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT request_id) AS requests
FROM status_steps
WHERE previous_status IS NOT NULL
GROUP BY ALL
