SELECT 'status' AS column_name, status AS value, count(*) AS failures
FROM request_records
WHERE status NOT IN ('Open', 'In Progress', 'Pending', 'Closed', 'Cancelled')
GROUP BY ALL
UNION ALL
SELECT 'council_district', council_district, count(*)
FROM request_records
WHERE NOT regexp_full_match(council_district, '[1-9]|[12][0-9]|3[0-5]')
GROUP BY ALL
