-- Uses: ranked_parcel_rows
WITH kept AS (
    FROM ranked_parcel_rows
    QUALIFY recency = min(recency) OVER (PARTITION BY parcel_id, source_file_name)
), compared AS (
    SELECT *, {'owner': owner_name, 'use': land_use_description, 'value': total_appraised_value}
                  AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY parcel_id ORDER BY source_file_name)
               AS changed
    FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY parcel_id ORDER BY source_file_name)
                  AS number
    FROM compared
), versions AS (
    SELECT parcel_id, number::INTEGER AS version, owner_name, land_use_description,
           total_appraised_value, count(*) AS snapshots,
           first(snapshot_at ORDER BY source_file_name) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER in_order AS valid_to,
       lead(version) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY parcel_id ORDER BY version)
