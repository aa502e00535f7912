SELECT 'zones' AS dest, coalesce(max(zone_id), 0) AS highest FROM zones
UNION ALL SELECT 'zone_info', coalesce(max(info_id), 0) FROM zone_info
UNION ALL SELECT 'members', coalesce(max(member_id), 0) FROM members
UNION ALL SELECT 'forecasts', coalesce(max(forecast_id), 0) FROM forecasts
UNION ALL SELECT 'log_lines', coalesce(max(log_id), 0) FROM log_lines
