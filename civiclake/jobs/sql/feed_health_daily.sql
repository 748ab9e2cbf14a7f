-- Uses: screened_responses
WITH calendar AS (
    SELECT dataset,
           unnest(
               generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY)
           )::DATE AS fetch_date
    FROM api_responses
    GROUP BY dataset
), days AS (
    SELECT dataset, fetch_date, count(response_id) AS fetches,
           count(*) FILTER (verdict = 'ok') AS accepted,
           coalesce(
               sum(json_array_length(document, '$.features')) FILTER (verdict = 'ok'), 0
           )::BIGINT AS features
    FROM calendar
    LEFT JOIN (SELECT *, fetched_at::DATE AS fetch_date FROM screened_responses)
        USING (dataset, fetch_date)
    GROUP BY ALL
)
SELECT *, (fetch_date - max(fetch_date) FILTER (accepted > 0) OVER so_far)::INTEGER AS stale_days
FROM days
WINDOW so_far AS (PARTITION BY dataset ORDER BY fetch_date)
