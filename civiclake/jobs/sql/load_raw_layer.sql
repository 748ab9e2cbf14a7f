-- Uses: documents
SELECT feed, source_file_name,
       CASE json_type(document) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            ELSE 'scalar' END AS json_kind,
       CASE WHEN json_type(document, '$.features') = 'ARRAY'
            THEN json_array_length(document, '$.features')::BIGINT END AS feature_count
FROM documents
