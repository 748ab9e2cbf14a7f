-- Uses: requests_by_type, housing_by_city, housing_by_land_use, city_operations_summary
SELECT panel,
       row_number() OVER (PARTITION BY panel ORDER BY value DESC NULLS LAST, label)::INTEGER
           AS position,
       label, value
FROM (
    SELECT 'request_types', request_type, total_requests::DOUBLE FROM requests_by_type
    UNION ALL SELECT 'appraisals', property_city, average_appraised_value FROM housing_by_city
    UNION ALL SELECT 'land_uses', land_use_description, total_properties FROM housing_by_land_use
    UNION ALL SELECT 'cities', city, total_311_requests FROM city_operations_summary
) AS bars (panel, label, value)
QUALIFY position <= CASE panel WHEN 'cities' THEN 10 ELSE 7 END
