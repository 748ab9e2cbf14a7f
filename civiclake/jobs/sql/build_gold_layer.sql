-- Uses: requests_by_type, requests_by_status, requests_by_city_type, requests_by_city_status
-- Uses: violations_by_subrequest_type, housing_by_city, housing_by_land_use
-- Uses: housing_by_city_land_use, city_operations_summary
SELECT table_name, row_count, coalesce(records, 0)::BIGINT AS records_counted
FROM (
    SELECT 'requests_by_type', count(*), sum(total_requests) FROM requests_by_type
    UNION ALL
    SELECT 'requests_by_status', count(*), sum(total_requests) FROM requests_by_status
    UNION ALL
    SELECT 'requests_by_city_type', count(*), sum(total_requests) FROM requests_by_city_type
    UNION ALL
    SELECT 'requests_by_city_status', count(*), sum(total_requests) FROM requests_by_city_status
    UNION ALL
    SELECT 'violations_by_subrequest_type', count(*), sum(total_requests)
    FROM violations_by_subrequest_type
    UNION ALL
    SELECT 'housing_by_city', count(*), sum(total_properties) FROM housing_by_city
    UNION ALL
    SELECT 'housing_by_land_use', count(*), sum(total_properties) FROM housing_by_land_use
    UNION ALL
    SELECT 'housing_by_city_land_use', count(*), sum(total_properties) FROM housing_by_city_land_use
    UNION ALL
    SELECT 'city_operations_summary', count(*), sum(total_311_requests + total_properties)
    FROM city_operations_summary
) AS inventory (table_name, row_count, records)
