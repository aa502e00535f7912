-- uses: capture_changes
SELECT seq, forecast_id, 'Forecast added for zone ' || new_zone_id AS message, run_at AS logged_at
FROM capture_changes
WHERE op = 'INSERT'
