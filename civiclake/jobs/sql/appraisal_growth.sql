-- Uses: ranked_parcel_rows
WITH year_ends AS (
    SELECT parcel_id, city_key, total_appraised_value AS value,
           year(snapshot_at)::INTEGER AS snapshot_year
    FROM ranked_parcel_rows
    WHERE isfinite(total_appraised_value) AND total_appraised_value > 0
    QUALIFY recency = min(recency) OVER (PARTITION BY parcel_id, snapshot_year)
)
SELECT later.city_key AS property_city, later.snapshot_year, count(*) AS parcels,
       median(later.value / earlier.value) AS median_factor,
       sum(later.value) / sum(earlier.value) AS total_factor
FROM year_ends later
JOIN year_ends earlier
    ON earlier.parcel_id = later.parcel_id AND earlier.snapshot_year = later.snapshot_year - 1
WHERE later.city_key IS NOT NULL
GROUP BY 1, 2
