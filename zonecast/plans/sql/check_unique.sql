WITH held (table_name, key_text) AS (
    SELECT 'forecasts', zone_id || '/' || forecast_date FROM forecasts
    UNION ALL SELECT 'responses', seq::VARCHAR FROM responses
    UNION ALL SELECT 'forecast_edits', seq::VARCHAR FROM forecast_edits
    UNION ALL SELECT 'notifications', seq::VARCHAR FROM notifications
)
SELECT table_name, key_text, count(*) AS n_rows FROM held WHERE key_text IS NOT NULL GROUP BY ALL HAVING n_rows > 1
