-- uses: observations, latest_per_zone
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, forecast_date) AS n_writes
    FROM observations
    WHERE error_kind IS NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY seq DESC) = 1
)
SELECT zone_id, forecast_date, winners.conditions, winners.temp_c, forecast_id AS stored_id, n_writes
FROM winners LEFT JOIN latest_per_zone USING (zone_id, forecast_date)
