-- uses: capture_changes
WITH announced AS (
    SELECT min(seq) AS seq, 'bulletin_mail' AS channel, run_at AS ts, op, forecast_id,
           coalesce(new_zone_id, old_zone_id) AS zone_id,
           coalesce(new_forecast_date, old_forecast_date) AS forecast_date
    FROM capture_changes
    GROUP BY ALL
)
SELECT *,
       json_object('op', op, 'table_name', 'forecasts', 'zone_id', zone_id, 'forecast_id', forecast_id,
                   'forecast_date', forecast_date, 'recorded_at', strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'))::VARCHAR
       AS payload
FROM announced
