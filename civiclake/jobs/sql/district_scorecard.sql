-- Uses: described_requests
SELECT *, rank() OVER (ORDER BY open_requests DESC)::INTEGER AS backlog_rank
FROM (
    SELECT trim(council_district, ' ') AS council_district, count(*) AS requests,
           count(*) FILTER (is_violation) AS violations, count(days_open) AS open_requests,
           count(*) FILTER (days_open < 30) AS open_under_30_days,
           count(*) FILTER (days_open >= 30 AND days_open < 90) AS open_30_to_90_days,
           count(*) FILTER (days_open >= 90) AS open_90_days_plus
    FROM (
        SELECT *, TIMESTAMP '2026-01-01' AS report_time,
               CASE WHEN date_time_closed IS NULL OR date_time_closed > report_time
                    THEN date_sub('day', date_time_opened, report_time) END AS days_open
        FROM described_requests
    )
    WHERE date_time_opened < report_time AND trim(council_district, ' ') <> ''
    GROUP BY 1
)
