-- Uses: current_parcels
SELECT parcel_id, city_key AS property_city, land_use_description, total_appraised_value,
       quantile_cont(total_appraised_value, 0.25) OVER peers AS lower_quartile,
       quantile_cont(total_appraised_value, 0.75) OVER peers AS upper_quartile,
       CASE WHEN lower_quartile - total_appraised_value > 3 * (upper_quartile - lower_quartile)
            THEN 'low'
            WHEN total_appraised_value - upper_quartile > 3 * (upper_quartile - lower_quartile)
            THEN 'high' END AS side
FROM current_parcels
WHERE city_key IS NOT NULL AND trim(land_use_description, ' ') <> ''
  AND isfinite(total_appraised_value)
WINDOW peers AS (PARTITION BY city_key, land_use_description)
QUALIFY count(*) OVER peers >= 10 AND side IS NOT NULL
