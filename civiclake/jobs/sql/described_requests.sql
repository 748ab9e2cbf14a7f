-- The latest row of every request, with the traits that reports ask about.
-- Uses: current_requests
SELECT *,
       nullif(upper(trim(city, ' ')), '') AS city_key,
       regexp_replace(city_key, ' +', ' ', 'g') AS place_city,
       nullif(regexp_replace(upper(trim(address, ' ')), ' +', ' ', 'g'), '') AS place_address,
       nullif(upper(trim(request_type, ' ')), '') AS type_key,
       coalesce(contains(type_key, 'PROPERTY VIOLATION'), false) AS is_violation,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
           AS is_located
FROM current_requests
