WITH cells AS (
    SELECT 'request_records' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM request_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'parcel_records', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM parcel_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'request_records' AS table_name, column_name, column_type FROM (DESCRIBE request_records)
    UNION ALL SELECT 'parcel_records', column_name, column_type FROM (DESCRIBE parcel_records)
), frequencies AS (
    SELECT table_name, column_name,
           CASE WHEN column_type = 'DOUBLE' AND value = '-0.0' THEN '0.0' ELSE value END AS seen,
           count(cells.table_name) AS times
    FROM declared LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(times)::BIGINT AS total_rows,
       coalesce(sum(times) FILTER (seen IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(times) FILTER (trim(seen, ' ') = ''), 0)::BIGINT AS blank_rows,
       count(seen) AS distinct_values,
       coalesce(max(times) FILTER (seen IS NOT NULL), 0) AS top_value_rows
FROM frequencies
GROUP BY ALL
