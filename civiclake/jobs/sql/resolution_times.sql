-- Uses: described_requests
SELECT city_key AS city, request_type, count(*) AS closed_requests, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT *, (epoch_us(date_time_closed) - epoch_us(date_time_opened)) / 3600e6 AS hours
    FROM described_requests
)
WHERE city_key IS NOT NULL AND type_key IS NOT NULL AND hours >= 0
GROUP BY 1, 2
