-- uses: observations, latest_per_zone
WITH winners AS (
    SELECT *, min(seq) OVER (PARTITION BY zone_id, forecast_date) AS first_seq
    FROM observations
    WHERE error_kind IS NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY seq DESC) = 1
), written AS (
    SELECT winners.*, forecast_id AS stored_id FROM winners LEFT JOIN latest_per_zone USING (zone_id, forecast_date)
)
SELECT (SELECT coalesce(max(forecast_id), 0) FROM forecasts) + row_number() OVER (ORDER BY first_seq) AS forecast_id,
       stored_id, zone_id, forecast_date, conditions, temp_c, 'inserted' AS action
FROM written WHERE stored_id IS NULL
UNION ALL
SELECT stored_id, stored_id, zone_id, forecast_date, conditions, temp_c, 'updated'
FROM written WHERE stored_id IS NOT NULL
UNION ALL
SELECT forecast_id, forecast_id, zone_id, forecast_date, conditions, temp_c, 'kept'
FROM forecasts ANTI JOIN written ON stored_id = forecast_id
