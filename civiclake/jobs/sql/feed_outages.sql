-- Uses: screened_responses
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, dataset,
       min(fetched_at) AS started_at, count(*) AS failures, min(next_success) AS recovered_at
FROM (
    SELECT response_id, dataset, fetched_at, verdict,
           count(*) FILTER (verdict = 'ok') OVER from_here AS successes_left,
           min(fetched_at) FILTER (verdict = 'ok') OVER from_here AS next_success
    FROM screened_responses
    WINDOW from_here AS (PARTITION BY dataset ORDER BY fetched_at DESC, response_id DESC)
)
WHERE verdict <> 'ok'
GROUP BY dataset, successes_left
