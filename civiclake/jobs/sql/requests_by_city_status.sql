-- Uses: city_request_rows
SELECT city, status, count(*) AS total_requests
FROM city_request_rows
GROUP BY ALL
HAVING trim(status, ' ') <> ''
