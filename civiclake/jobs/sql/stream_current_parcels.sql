-- Uses: current_parcels
SELECT * EXCLUDE (snapshot_at, recency, city_key, place_city, place_address) FROM current_parcels
