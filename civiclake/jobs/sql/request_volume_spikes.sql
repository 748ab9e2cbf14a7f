-- Uses: described_requests
WITH days AS (
    SELECT city_key AS city, opened_date, sum(of_type)::BIGINT AS requests,
           first(request_type ORDER BY of_type DESC, request_type)
               FILTER (trim(request_type, ' ') <> '') AS top_request_type
    FROM (
        SELECT city_key, date_time_opened::DATE AS opened_date, request_type, count(*) AS of_type
        FROM described_requests
        WHERE city_key IS NOT NULL AND date_time_opened IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT this.city, this.opened_date, this.requests, coalesce(sum(past.requests), 0) / 28 AS baseline,
       this.top_request_type
FROM days this
LEFT JOIN days past
    ON past.city = this.city AND this.opened_date - past.opened_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING this.requests >= 5 AND this.requests > 3 * baseline
