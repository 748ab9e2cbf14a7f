WITH keys (table_name, city, other) AS (
    SELECT 'requests_by_type', 'no key', request_type FROM request_records
    UNION ALL SELECT 'requests_by_status', 'no key', status FROM request_records
    UNION ALL SELECT 'requests_by_city_type', city, request_type FROM request_records
    UNION ALL SELECT 'requests_by_city_status', city, status FROM request_records
    UNION ALL SELECT 'housing_by_city', property_city, 'no key' FROM parcel_records
    UNION ALL SELECT 'housing_by_land_use', 'no key', land_use_description FROM parcel_records
    UNION ALL
    SELECT 'housing_by_city_land_use', property_city, land_use_description FROM parcel_records
), fates AS (
    SELECT table_name,
           CASE WHEN coalesce(trim(city, ' '), '') = '' THEN 'blank city'
                WHEN coalesce(trim(other, ' '), '') = '' THEN 'blank other'
                ELSE 'counted' END AS fate
    FROM keys
)
SELECT table_name, count(fate) AS silver_rows, count(*) FILTER (fate = 'counted') AS counted_rows,
       count(*) FILTER (fate = 'blank city') AS blank_city_rows,
       count(*) FILTER (fate = 'blank other') AS blank_other_rows
FROM (
    SELECT unnest([
        'requests_by_type', 'requests_by_status', 'requests_by_city_type',
        'requests_by_city_status', 'housing_by_city', 'housing_by_land_use',
        'housing_by_city_land_use'
    ]) AS table_name
)
LEFT JOIN fates USING (table_name)
GROUP BY ALL
