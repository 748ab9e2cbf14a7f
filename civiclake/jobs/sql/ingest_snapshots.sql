-- Uses: screened_responses
SELECT response_id, dataset, verdict,
       CASE WHEN verdict <> 'ok' THEN NULL
            WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)
            ELSE coalesce(json_array_length(document, '$.features'), len(json_keys(document)))
       END::BIGINT AS record_count,
       file_name
FROM screened_responses
