-- Uses: features
SELECT feed, attribute,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(DISTINCT source_file_name) AS files,
       min(source_file_name) AS first_file_name, max(source_file_name) AS last_file_name
FROM (
    SELECT feed, source_file_name, unnest(json_keys(attributes)) AS attribute,
           unnest(json_type(attributes, '$.*')) AS kind
    FROM features
    WHERE json_type(attributes) = 'OBJECT'
)
GROUP BY ALL
