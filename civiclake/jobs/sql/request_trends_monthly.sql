-- Uses: described_requests
WITH months AS (
    SELECT city_key AS city, request_type, date_trunc('month', date_time_opened)::DATE AS month,
           count(*) AS requests
    FROM described_requests
    WHERE city_key IS NOT NULL AND type_key IS NOT NULL AND date_time_opened IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT this.*, coalesce(month_before.requests, 0) AS previous_month_requests,
       coalesce(year_before.requests, 0) AS year_before_requests
FROM months this
LEFT JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM months) month_before
    USING (city, request_type, month)
LEFT JOIN (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM months) year_before
    USING (city, request_type, month)
