-- uses: observations
SELECT seq, zone_id, forecast_date, conditions, temp_c, error_kind FROM observations
