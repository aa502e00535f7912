-- uses: calendar
WITH lacking AS (
    SELECT zone_id, forecast_date,
           forecast_date - row_number() OVER (PARTITION BY zone_id ORDER BY forecast_date)::INTEGER AS island
    FROM (SELECT zone_id, unnest((SELECT list(report_date) FROM calendar)) AS forecast_date FROM zones)
    ANTI JOIN forecasts USING (zone_id, forecast_date)
)
SELECT zone_id, min(forecast_date) AS gap_start, max(forecast_date) AS gap_end, count(*)::INTEGER AS n_days
FROM lacking
GROUP BY zone_id, island
