-- Every element of every document's features array.
-- Uses: documents
SELECT *, feature -> '$.attributes' AS attributes,
       json_type(feature, '$.attributes') IS NOT NULL AS has_attributes
FROM (
    SELECT feed, source_file_name, loaded_at,
           (generate_subscripts(elements, 1) - 1)::INTEGER AS feature_index,
           unnest(elements) AS feature
    FROM (SELECT *, json_extract(document, '$.features[*]') AS elements FROM documents)
    WHERE json_type(document, '$.features') = 'ARRAY'
)
