-- uses: sections
WITH cells (table_name, row_id, column_name, zone_id, report_date) AS (
    SELECT 'zones', zone_id, 'label', zone_id, report_date FROM sections WHERE label IS NULL
    UNION SELECT 'zones', zone_id, 'country', zone_id, report_date FROM sections WHERE country IS NULL
    UNION SELECT 'zones', zone_id, 'city', zone_id, report_date FROM sections WHERE city IS NULL
    UNION SELECT 'forecasts', forecast_id, 'conditions', zone_id, report_date FROM sections WHERE conditions IS NULL
    UNION SELECT 'forecasts', forecast_id, 'temp_c', zone_id, report_date FROM sections WHERE temp_c IS NULL
    UNION SELECT 'zone_info', info_id, 'summary', zone_id, report_date FROM sections WHERE summary IS NULL
    UNION SELECT 'zone_info', info_id, 'trivia', zone_id, report_date FROM sections WHERE trivia IS NULL
    UNION SELECT 'zone_info', info_id, 'image_url', zone_id, report_date FROM sections WHERE image_url IS NULL
    UNION SELECT 'zone_info', info_id, 'video_url', zone_id, report_date FROM sections WHERE video_url IS NULL
)
SELECT table_name, row_id, column_name, zone_id,
       count(*) AS n_days, min(report_date) AS first_date, max(report_date) AS last_date
FROM cells
GROUP BY ALL
