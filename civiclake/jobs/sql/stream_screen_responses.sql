-- Uses: screened_responses
SELECT dataset, fetched_at::DATE AS fetch_date, verdict, count(*) AS responses,
       max(response_id) AS last_response_id
FROM screened_responses
GROUP BY ALL
