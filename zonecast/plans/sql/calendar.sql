SELECT unnest(generate_series(min(forecast_date), max(forecast_date), INTERVAL 1 DAY))::DATE AS report_date
FROM forecasts
