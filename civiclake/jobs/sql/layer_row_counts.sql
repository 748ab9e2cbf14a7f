-- Uses: documents, features
WITH records (layer, feed) AS (
    SELECT 'raw', feed FROM documents
    UNION ALL SELECT 'bronze', feed FROM features
    UNION ALL SELECT 'silver', feed FROM features WHERE has_attributes
), expected (layer, feed) AS (
    SELECT unnest(['raw', 'bronze', 'silver']), 'requests'
    UNION ALL SELECT unnest(['raw', 'bronze', 'silver']), 'parcels'
    UNION ALL SELECT unnest(['raw', 'bronze']), 'facilities'
)
SELECT layer, feed, count(records.feed) AS record_count
FROM expected LEFT JOIN records USING (layer, feed)
GROUP BY ALL
