SELECT DISTINCT * REPLACE (timezone('UTC', run_at) AS run_at) FROM forecast_edits
