-- Uses: described_requests
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 500)::BIGINT AS cell_row, floor(longitude * 500)::BIGINT AS cell_column,
           count(*) AS violations
    FROM described_requests
    WHERE is_violation AND is_located
    GROUP BY ALL
    HAVING violations >= 3
), reachable (cell_row, cell_column, violations, to_row, to_column, to_violations) AS (
    SELECT *, * FROM dense
    UNION
    SELECT reachable.cell_row, reachable.cell_column, reachable.violations, dense.*
    FROM reachable
    JOIN dense ON dense.cell_row BETWEEN to_row - 1 AND to_row + 1
              AND dense.cell_column BETWEEN to_column - 1 AND to_column + 1
)
SELECT cell_row, cell_column, violations, min(to_row) AS hotspot_row,
       first(to_column ORDER BY to_row, to_column) AS hotspot_column, count(*) AS hotspot_cells,
       sum(to_violations)::BIGINT AS hotspot_violations
FROM reachable
GROUP BY ALL
