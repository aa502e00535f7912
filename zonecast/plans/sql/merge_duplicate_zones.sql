-- uses: duplicate_zone_groups
WITH grouped AS (
    SELECT zone_id, group_id AS survivor_id FROM duplicate_zone_groups WHERE group_size > 1
), judged AS (
    SELECT 'zones' AS table_name, zone_id AS row_id, zone_id <> survivor_id AS is_deleted, zone_id, survivor_id
    FROM grouped
    UNION ALL
    SELECT 'zone_info', info_id, false, zone_id, survivor_id FROM zone_info JOIN grouped USING (zone_id)
    UNION ALL
    SELECT 'forecasts', forecast_id,
           forecast_date IS NOT NULL AND forecast_id < max(forecast_id) OVER (PARTITION BY survivor_id, forecast_date),
           zone_id, survivor_id
    FROM forecasts JOIN grouped USING (zone_id)
)
SELECT table_name, row_id, if(is_deleted, 'deleted', 'moved') AS action, zone_id AS old_zone_id, survivor_id
FROM judged
WHERE is_deleted OR zone_id <> survivor_id
