-- Uses: described_requests
SELECT place_city AS city, place_address AS address, count(*) AS violations,
       max(recent) AS peak_in_90_days,
       min(date_time_opened) FILTER (recent >= 3) AS first_flagged_at
FROM (
    SELECT place_city, place_address, date_time_opened, count(*) OVER (
        PARTITION BY place_city, place_address ORDER BY date_time_opened
        RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW
    ) AS recent
    FROM described_requests
    WHERE is_violation AND place_city IS NOT NULL AND place_address IS NOT NULL
      AND date_time_opened IS NOT NULL
)
GROUP BY ALL
HAVING peak_in_90_days >= 3
