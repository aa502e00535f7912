-- uses: distinct_responses
SELECT date_trunc('hour', run_at) AS hour_start,
       count(DISTINCT zone_id) AS n_asked,
       count(DISTINCT zone_id) FILTER (error IS NOT NULL) AS n_failing,
       n_failing * 5 > n_asked AS alert
FROM distinct_responses
GROUP BY hour_start
