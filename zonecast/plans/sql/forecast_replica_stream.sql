-- uses: distinct_edits
SELECT forecast_id, zone_id, forecast_date, conditions, temp_c, seq AS last_seq
FROM distinct_edits
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY seq DESC) = 1 AND NOT is_delete
UNION ALL
SELECT forecast_id, zone_id, forecast_date, conditions, temp_c, NULL
FROM forecasts ANTI JOIN distinct_edits USING (forecast_id)
