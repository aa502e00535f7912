SELECT forecast_id, zone_id, conditions, temp_c, forecast_date FROM forecasts
