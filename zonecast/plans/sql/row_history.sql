-- uses: distinct_edits
WITH states AS (
    SELECT forecast_id, seq, run_at,
           if(is_delete, NULL, struct_pack(zone_id, forecast_date, conditions, temp_c)) AS image
    FROM distinct_edits
    UNION ALL
    SELECT forecast_id, NULL, NULL, struct_pack(zone_id, forecast_date, conditions, temp_c) FROM forecasts
)
SELECT *, lag(image) OVER (PARTITION BY forecast_id ORDER BY seq NULLS FIRST) AS former FROM states
