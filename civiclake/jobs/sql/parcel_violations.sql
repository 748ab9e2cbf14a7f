-- Every current parcel with the violations that it answers for.
-- Uses: current_parcels, reported_violations
SELECT parcel.*,
       CASE WHEN parcel_id = min(parcel_id) OVER (PARTITION BY place_city, place_address)
            THEN coalesce(reports, 0) ELSE 0 END AS violations
FROM current_parcels parcel
LEFT JOIN (
    SELECT place_city, place_address, count(*) AS reports FROM reported_violations GROUP BY ALL
) USING (place_city, place_address)
