-- Uses: build_silver_requests
SELECT city, status, count(*) AS total_requests
FROM build_silver_requests
WHERE city <> '' AND trim(status, ' ') <> ''
GROUP BY ALL
