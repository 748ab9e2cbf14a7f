-- Uses: documents
WITH steps AS (
    SELECT feed, source_file_name,
           list_distinct([name ->> '$' FOR name IN json_extract(document, '$.fields[*].name')
                          IF json_type(name) = 'VARCHAR']) AS names,
           lag(names) OVER in_order AS previous_names,
           lag(source_file_name) OVER in_order AS previous_file_name
    FROM documents
    WHERE json_array_length(document, '$.fields') > 0
    WINDOW in_order AS (PARTITION BY feed ORDER BY source_file_name)
)
SELECT feed, source_file_name, field_name,
       CASE WHEN list_contains(names, field_name) THEN 'added' ELSE 'removed' END AS change,
       previous_file_name
FROM (SELECT *, unnest(names || previous_names) AS field_name FROM steps)
WHERE list_contains(names, field_name) <> list_contains(previous_names, field_name)
