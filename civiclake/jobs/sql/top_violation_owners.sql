-- Uses: parcel_violations
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY violations DESC, owner_name)::INTEGER
           AS position,
       owner_name, parcels, violations
FROM (
    SELECT place_city AS city,
           regexp_replace(upper(trim(owner_name, ' ')), ' +', ' ', 'g') AS owner_name,
           count(*) AS parcels, sum(violations)::BIGINT AS violations
    FROM parcel_violations
    WHERE place_city IS NOT NULL AND place_address IS NOT NULL AND trim(owner_name, ' ') <> ''
    GROUP BY 1, 2
)
WHERE violations > 0
QUALIFY position <= 10
