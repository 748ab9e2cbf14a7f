-- Uses: city_request_rows
SELECT city, date_time_opened::DATE AS opened_date, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (contains(upper(request_type), 'PROPERTY VIOLATION'))
           AS violations
FROM city_request_rows
WHERE trim(request_id, ' ') <> '' AND date_time_opened IS NOT NULL
GROUP BY ALL
