-- Uses: documents
SELECT feed, source_file_name,
       min(source_file_name) OVER same_text AS kept_file_name,
       kept_file_name <> source_file_name AS is_copy,
       count(*) OVER same_text AS copies,
       strlen(raw_data) AS payload_bytes
FROM documents
WINDOW same_text AS (PARTITION BY feed, raw_data)
