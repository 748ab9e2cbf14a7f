-- Uses: reported_violations, current_parcels
SELECT request_id, place_city AS city, place_address AS address, min(parcel_id) AS parcel_id,
       first(owner_name ORDER BY parcel_id) AS owner_name, count(parcel_id) AS parcels_at_address
FROM reported_violations LEFT JOIN current_parcels USING (place_city, place_address)
GROUP BY ALL
