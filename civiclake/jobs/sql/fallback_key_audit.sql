-- Uses: parcel_candidates
SELECT column_name, coalesce(candidates[1].key, '(none)') AS winning_key,
       count(*) AS records,
       count(*) FILTER (NOT usable[1]) AS unusable,
       count(*) FILTER (NOT usable[1] AND list_contains(usable, true)) AS shadowed
FROM (
    SELECT *, [CASE column_name WHEN 'total_appraised_value' THEN c.number IS NOT NULL
                    ELSE trim(c.text, ' ') <> '' END FOR c IN candidates] AS usable
    FROM parcel_candidates
)
WHERE column_name
      IN ('owner_name', 'property_city', 'land_use_description', 'total_appraised_value')
GROUP BY ALL
