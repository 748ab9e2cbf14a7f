-- DuckDB counts edits in bytes, so the wide characters of each upper-case pair are first
-- swapped for lower-case letters.
-- Uses: city_operations_summary
WITH cities AS (
    SELECT city, total_311_requests + total_properties AS records FROM city_operations_summary
)
SELECT city, intended_city,
       levenshtein(translate(city, wide, 'abcdefghijklmnopqrstuvwxyz'),
                   translate(intended_city, wide, 'abcdefghijklmnopqrstuvwxyz'))::INTEGER AS edits,
       records, intended_records
FROM (
    SELECT rare.*, common.city AS intended_city, common.records AS intended_records,
           array_to_string(list_distinct(
               regexp_extract_all(rare.city || common.city, '[^\x00-\x7f]')
           ), '') AS wide
    FROM cities rare JOIN cities common ON common.records >= 20 * rare.records
)
WHERE edits <= 2
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY edits, intended_records DESC, intended_city
) = 1
