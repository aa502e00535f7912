-- uses: observations
SELECT zone_id, forecast_date,
       last(run_at ORDER BY seq) AS kept_run_at,
       last(conditions ORDER BY seq) AS kept_conditions,
       last(temp_c ORDER BY seq) AS kept_temp_c,
       last(run_at ORDER BY run_at, seq) AS newest_run_at,
       last(conditions ORDER BY run_at, seq) AS newest_conditions,
       last(temp_c ORDER BY run_at, seq) AS newest_temp_c
FROM observations
WHERE error_kind IS NULL
GROUP BY zone_id, forecast_date
HAVING (kept_conditions, kept_temp_c) IS DISTINCT FROM (newest_conditions, newest_temp_c)
