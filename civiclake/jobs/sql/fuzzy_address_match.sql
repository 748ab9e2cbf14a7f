-- DuckDB counts edits in bytes, so the wide characters of each upper-case pair are first
-- swapped for lower-case letters.
-- Uses: placed_request_rows
WITH known AS (
    SELECT DISTINCT regexp_replace(upper(trim(property_city, ' ')), ' +', ' ', 'g') AS city,
           regexp_replace(upper(trim(property_address, ' ')), ' +', ' ', 'g') AS address
    FROM parcel_records
), unmatched AS (
    SELECT place_city AS city, place_address AS address, count(*) AS request_rows
    FROM placed_request_rows
    ANTI JOIN known ON known.city = place_city AND known.address = place_address
    GROUP BY 1, 2
), candidates AS (
    SELECT unmatched.city, unmatched.address, known.address AS candidate,
           array_to_string(list_distinct(
               regexp_extract_all(unmatched.address || candidate, '[^\x00-\x7f]')
           ), '') AS wide,
           levenshtein(translate(unmatched.address, wide, 'abcdefghijklmnopqrstuvwxyz'),
                       translate(candidate, wide, 'abcdefghijklmnopqrstuvwxyz')) AS distance
    FROM unmatched
    JOIN known ON known.city = unmatched.city
              AND split_part(known.address, ' ', 1) = split_part(unmatched.address, ' ', 1)
)
SELECT city, address, first(candidate ORDER BY distance, candidate) AS matched_address,
       min(distance)::INTEGER AS edits, request_rows
FROM unmatched LEFT JOIN (FROM candidates WHERE distance <= 2) USING (city, address)
GROUP BY ALL
