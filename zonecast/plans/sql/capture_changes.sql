-- uses: row_history
SELECT seq, run_at,
       CASE WHEN former IS NULL THEN 'INSERT' WHEN image IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
       forecast_id,
       former.zone_id AS old_zone_id, former.forecast_date AS old_forecast_date,
       former.conditions AS old_conditions, former.temp_c AS old_temp_c,
       image.zone_id AS new_zone_id, image.forecast_date AS new_forecast_date,
       image.conditions AS new_conditions, image.temp_c AS new_temp_c
FROM row_history
WHERE seq IS NOT NULL AND (former IS NOT NULL OR image IS NOT NULL)
