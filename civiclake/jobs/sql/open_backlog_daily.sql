-- Uses: described_requests
WITH kept AS (
    FROM described_requests
    WHERE city_key IS NOT NULL AND coalesce(date_time_closed, date_time_opened) >= date_time_opened
), events (city, activity_date, change) AS (
    SELECT city_key, date_time_opened::DATE, 1 FROM kept
    UNION ALL
    SELECT city_key, date_time_closed::DATE, -1 FROM kept WHERE date_time_closed IS NOT NULL
)
SELECT city, activity_date, count(*) FILTER (change = 1) AS opened,
       count(*) FILTER (change = -1) AS closed,
       sum(sum(change)) OVER (PARTITION BY city ORDER BY activity_date)::BIGINT AS backlog
FROM events
GROUP BY city, activity_date
