-- uses: distinct_responses
WITH periods AS (
    SELECT error, time_bucket(INTERVAL 6 HOUR, run_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM distinct_responses
)
SELECT window_start, count(*) AS n_responses, count(error) AS n_errors,
       n_errors / n_responses AS error_rate, n_errors * 5 > n_responses AS alert
FROM periods
GROUP BY window_start
