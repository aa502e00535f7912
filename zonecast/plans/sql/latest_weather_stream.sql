-- uses: observations
WITH newest AS (
    SELECT zone_id, run_at AS observed_at, conditions, temp_c
    FROM observations
    WHERE error_kind IS NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY run_at DESC, seq DESC) = 1
)
SELECT zone_id, observed_at, newest.conditions, newest.temp_c,
       count(error_kind) FILTER (observed_at IS NULL OR run_at > observed_at) AS n_failures_since
FROM observations JOIN zones USING (zone_id) LEFT JOIN newest USING (zone_id)
GROUP BY ALL
