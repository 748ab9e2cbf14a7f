-- The latest row of every parcel.
-- Uses: ranked_parcel_rows
SELECT * FROM ranked_parcel_rows WHERE recency = 1
