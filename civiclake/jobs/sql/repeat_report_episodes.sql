-- Uses: described_requests
WITH paused AS (
    SELECT place_city, place_address, type_key, date_time_opened AS opened,
           opened > lag(opened) OVER in_order + INTERVAL 168 HOUR AS after_pause
    FROM described_requests
    WHERE place_city IS NOT NULL AND place_address IS NOT NULL AND type_key IS NOT NULL
      AND date_time_opened IS NOT NULL
    WINDOW in_order AS (PARTITION BY place_city, place_address, type_key ORDER BY date_time_opened)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS episode
    FROM paused
    WINDOW in_order AS (PARTITION BY place_city, place_address, type_key ORDER BY opened)
)
SELECT place_city AS city, place_address AS address, type_key AS request_type,
       min(opened) AS first_opened, max(opened) AS last_opened, count(*) AS requests
FROM numbered
GROUP BY place_city, place_address, type_key, episode
HAVING requests >= 2
