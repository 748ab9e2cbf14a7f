-- Uses: city_request_rows
SELECT city, request_type, count(*) AS total_requests
FROM city_request_rows
GROUP BY ALL
HAVING trim(request_type, ' ') <> ''
