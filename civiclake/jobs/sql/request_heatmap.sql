-- Uses: described_requests
SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_row,
       floor(longitude * cells_per_degree)::BIGINT AS cell_column, count(*) AS requests,
       count(*) FILTER (is_violation) AS violations,
       count(*) FILTER (date_time_closed IS NULL) AS open_requests
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM described_requests)
WHERE is_located
GROUP BY ALL
