WITH children (table_name, row_id, zone_id) AS (
    SELECT 'forecasts', forecast_id, zone_id FROM forecasts
    UNION ALL SELECT 'zone_info', info_id, zone_id FROM zone_info
)
SELECT * FROM children ANTI JOIN zones USING (zone_id) WHERE zone_id IS NOT NULL
