-- Uses: parcel_violations
SELECT land_use_description, count(*) AS parcels,
       count(*) FILTER (violations > 0) AS parcels_with_violations,
       sum(violations)::BIGINT AS violations,
       1000 * sum(violations) / count(*) AS violations_per_1000
FROM parcel_violations
WHERE trim(land_use_description, ' ') <> ''
GROUP BY land_use_description
