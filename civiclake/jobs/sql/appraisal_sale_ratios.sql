-- Uses: current_parcels
SELECT city_key AS property_city, count(*) AS sold_parcels, median_ratio,
       sum(total_appraised_value) / sum(sale_price) AS weighted_ratio,
       100 * avg(abs(ratio - median_ratio)) / median_ratio AS dispersion
FROM (
    SELECT *, total_appraised_value / sale_price AS ratio,
           median(ratio) OVER (PARTITION BY city_key) AS median_ratio
    FROM current_parcels
    WHERE city_key IS NOT NULL AND isfinite(total_appraised_value) AND total_appraised_value > 0
      AND isfinite(sale_price) AND sale_price >= 1000
)
GROUP BY city_key, median_ratio
