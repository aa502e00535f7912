SELECT *, n_forecasts + n_info = 0 AS deletable
FROM (
    SELECT zone_id,
           (SELECT count(*) FROM forecasts WHERE forecasts.zone_id = zones.zone_id) AS n_forecasts,
           (SELECT count(*) FROM zone_info WHERE zone_info.zone_id = zones.zone_id) AS n_info
    FROM zones
)
