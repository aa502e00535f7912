-- uses: readings
SELECT zone_id, today.forecast_date, today.temp_c AS actual_c, yesterday.temp_c AS previous_c
FROM readings today JOIN readings yesterday USING (zone_id)
WHERE today.forecast_date = yesterday.forecast_date + 1 AND today.forecast_date >= DATE '2024-02-15'
