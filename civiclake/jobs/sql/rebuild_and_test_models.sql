-- Uses: build_silver_requests, build_silver_parcels
WITH cities AS (
    SELECT avg(total_appraised_value) AS mean
    FROM build_silver_parcels WHERE property_city <> '' GROUP BY property_city
), checks (table_name, column_name, rows_checked, failures) AS (
    SELECT 'silver_requests', unnest(['request_id', 'request_type', 'status']), count(*),
           count(*) - unnest([count(request_id), count(request_type), count(status)])
    FROM build_silver_requests
    UNION ALL
    SELECT 'requests_by_type', unnest(['request_type', 'total_requests']),
           count(DISTINCT request_type), 0
    FROM build_silver_requests WHERE trim(request_type, ' ') <> ''
    UNION ALL
    SELECT 'requests_by_status', unnest(['status', 'total_requests']), count(DISTINCT status), 0
    FROM build_silver_requests WHERE trim(status, ' ') <> ''
    UNION ALL
    SELECT 'housing_by_city',
           unnest(['property_city', 'total_properties', 'average_appraised_value']), count(*),
           unnest([0, 0, count(*) - count(mean)])
    FROM cities
)
SELECT *, failures = 0 AS passed FROM checks
