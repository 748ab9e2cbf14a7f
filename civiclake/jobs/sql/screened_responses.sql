-- Every response with its verdict and, if it lands, its file name.
WITH judged AS (
    SELECT *,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                WHEN document IS NULL THEN 'invalid_json'
                WHEN json_type(document, '$.error') IS NOT NULL THEN 'api_error'
                WHEN json_type(document) NOT IN ('OBJECT', 'ARRAY')
                     OR json_type(document, '$.features') <> 'ARRAY' THEN 'bad_shape'
                ELSE 'ok' END AS verdict,
           'raw_data/' || dataset || '/' || dataset || strftime(fetched_at, '_%Y%m%d_%H%M%S.json')
               AS name
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM api_responses)
)
SELECT * EXCLUDE (name),
       CASE WHEN verdict = 'ok' AND response_id = max(response_id) OVER (PARTITION BY name, verdict)
            THEN name END AS file_name
FROM judged
