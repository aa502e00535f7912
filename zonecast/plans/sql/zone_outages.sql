-- uses: distinct_responses
WITH runs AS (
    SELECT zone_id, run_at, bool_and(error IS NOT NULL) AS is_down FROM distinct_responses GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_down) OVER history AS stretch, lead(run_at) OVER history AS next_run_at
    FROM runs
    WINDOW history AS (PARTITION BY zone_id ORDER BY run_at)
)
SELECT zone_id, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS n_runs,
       last(next_run_at ORDER BY run_at) AS recovered_at
FROM numbered
WHERE is_down
GROUP BY zone_id, stretch
HAVING n_runs >= 3
