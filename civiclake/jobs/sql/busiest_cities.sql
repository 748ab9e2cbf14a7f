-- Uses: city_operations_summary
SELECT city,
       row_number() OVER (ORDER BY total_311_requests DESC, total_properties DESC, city)::INTEGER
           AS position,
       * EXCLUDE (city)
FROM city_operations_summary
QUALIFY position <= 10
