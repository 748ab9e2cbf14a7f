-- Uses: city_operations_summary
SELECT * FROM city_operations_summary
