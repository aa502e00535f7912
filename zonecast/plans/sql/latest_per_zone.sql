SELECT zone_id, forecast_date, forecast_id, conditions, temp_c
FROM forecasts
WHERE zone_id IS NOT NULL AND forecast_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY forecast_id DESC) = 1
