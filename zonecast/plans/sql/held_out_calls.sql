-- uses: distinct_responses
SELECT zone_id, run_at, first(error IS NOT NULL ORDER BY seq) AS failed
FROM distinct_responses
WHERE run_at >= TIMESTAMP '2024-03-15'
GROUP BY ALL
