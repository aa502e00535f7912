-- uses: observations, latest_per_zone
WITH history AS (
    SELECT seq, zone_id, forecast_date, conditions, temp_c FROM observations WHERE error_kind IS NULL
    UNION ALL
    SELECT NULL, zone_id, forecast_date, conditions, temp_c FROM latest_per_zone
), paired AS (
    SELECT seq, zone_id, forecast_date,
           if(row_number() OVER writes = 1, 'INSERT', 'UPDATE') AS op,
           lag(conditions) OVER writes AS old_conditions, lag(temp_c) OVER writes AS old_temp_c, conditions, temp_c
    FROM history
    WINDOW writes AS (PARTITION BY zone_id, forecast_date ORDER BY seq NULLS FIRST)
)
SELECT *, op = 'UPDATE' AND (old_conditions, old_temp_c) IS NOT DISTINCT FROM (conditions, temp_c) AS unchanged
FROM paired
WHERE seq IS NOT NULL
