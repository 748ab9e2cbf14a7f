-- Uses: described_requests
WITH reports AS (
    SELECT request_id, type_key, date_time_opened AS opened, latitude, longitude
    FROM described_requests
    WHERE is_located
)
SELECT later.request_id, earlier.request_id AS earlier_request_id,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(later.latitude - earlier.latitude) / 2) ^ 2
           + cos(radians(earlier.latitude)) * cos(radians(later.latitude))
             * sin(radians(later.longitude - earlier.longitude) / 2) ^ 2
       ))) AS distance_metres,
       (epoch_us(later.opened) - epoch_us(earlier.opened)) / 3600e6 AS hours_apart
FROM reports later
JOIN reports earlier
    ON earlier.type_key = later.type_key
   AND earlier.opened BETWEEN later.opened - INTERVAL 72 HOUR AND later.opened
WHERE (earlier.opened < later.opened OR earlier.request_id < later.request_id)
  AND distance_metres <= 50
QUALIFY row_number() OVER (
    PARTITION BY later.request_id ORDER BY earlier.opened DESC, earlier.request_id DESC
) = 1
