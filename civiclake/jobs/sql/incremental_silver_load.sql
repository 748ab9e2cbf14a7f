-- Uses: features
SELECT source_file_name, 1 AS load_run,
       count(*) FILTER (feed = 'parcels' AND has_attributes) AS silver_rows
FROM raw_parcels LEFT JOIN features USING (source_file_name)
GROUP BY ALL
