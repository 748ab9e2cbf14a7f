-- Uses: requests_by_city_type, housing_by_city, housing_by_city_land_use, city_operations_summary
SELECT city, panel,
       row_number() OVER (PARTITION BY city, panel ORDER BY value DESC, label)::INTEGER AS position,
       label, value
FROM (
    SELECT city, 'request_types', request_type, total_requests::DOUBLE FROM requests_by_city_type
    UNION ALL
    SELECT property_city, 'appraisals', property_city, average_appraised_value FROM housing_by_city
    UNION ALL
    SELECT property_city, 'land_uses', land_use_description, total_properties
    FROM housing_by_city_land_use
    UNION ALL
    SELECT city, 'cities', city, total_311_requests FROM city_operations_summary
) AS bars (city, panel, label, value)
QUALIFY position <= 7
