-- Uses: described_requests, ranked_parcel_rows
SELECT request_id, parcel_id, owner_name, land_use_description, total_appraised_value,
       snapshot_at AS parcel_snapshot_at
FROM described_requests request
LEFT JOIN ranked_parcel_rows parcel
    ON parcel.place_city = request.place_city AND parcel.place_address = request.place_address
   AND snapshot_at <= date_time_opened
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY snapshot_at DESC, parcel_id DESC, recency
) = 1
