-- Uses: city_request_rows, city_parcel_rows
SELECT city,
       count(*) FILTER (is_request) AS total_311_requests,
       count(*) FILTER (contains(upper(request_type), 'PROPERTY VIOLATION'))
           AS total_property_violations,
       count(*) FILTER (NOT is_request) AS total_properties,
       coalesce(avg(total_appraised_value), 0) AS average_appraised_value
FROM (
    SELECT city, true AS is_request, request_type FROM city_request_rows
    UNION ALL BY NAME
    SELECT property_city AS city, false AS is_request, total_appraised_value FROM city_parcel_rows
)
GROUP BY city
