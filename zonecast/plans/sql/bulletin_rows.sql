-- uses: sections
SELECT * EXCLUDE (forecast_id, html) FROM sections
