SELECT grouping(place, category, state)::INTEGER AS level, coalesce(place, 'ALL') AS city,
       coalesce(category, 'ALL') AS request_type, coalesce(state, 'ALL') AS status,
       count(*) AS total_rows,
       count(DISTINCT request_id) FILTER (trim(request_id, ' ') <> '') AS distinct_requests
FROM (
    SELECT request_id, coalesce(upper(trim(city, ' ')), '') AS place,
           CASE WHEN trim(request_type, ' ') <> '' THEN request_type ELSE '' END AS category,
           CASE WHEN trim(status, ' ') <> '' THEN status ELSE '' END AS state
    FROM request_records
)
GROUP BY CUBE (place, category, state)
HAVING total_rows > 0
