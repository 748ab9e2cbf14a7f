-- Uses: current_requests, current_parcels, city_operations_summary
WITH kept_requests AS (
    SELECT upper(trim(city, ' ')) AS city, count(*) AS requests,
           count(*) FILTER (contains(upper(request_type), 'PROPERTY VIOLATION')) AS violations
    FROM (
        FROM current_requests
        UNION ALL FROM request_records WHERE coalesce(trim(request_id, ' '), '') = ''
    )
    GROUP BY 1
), kept_parcels AS (
    SELECT upper(trim(property_city, ' ')) AS city, count(*) AS parcels,
           avg(total_appraised_value) AS mean
    FROM (
        FROM current_parcels
        UNION ALL BY NAME FROM parcel_records WHERE coalesce(trim(parcel_id, ' '), '') = ''
    )
    GROUP BY 1
)
SELECT city, coalesce(requests, 0) AS total_311_requests,
       coalesce(violations, 0) AS total_property_violations,
       coalesce(parcels, 0) AS total_properties, coalesce(mean, 0) AS average_appraised_value,
       every_row.total_311_requests - coalesce(requests, 0) AS dropped_request_rows,
       every_row.total_properties - coalesce(parcels, 0) AS dropped_parcel_rows
FROM city_operations_summary every_row
LEFT JOIN kept_requests USING (city)
LEFT JOIN kept_parcels USING (city)
