-- uses: latest_per_zone, forecast_replica_stream
WITH edited AS (
    SELECT * FROM forecast_replica_stream
    WHERE forecast_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY forecast_id DESC) = 1
)
SELECT forecast_date AS report_date,
       count(*) FILTER (former.forecast_id IS NULL) AS n_added,
       count(*) FILTER (edited.forecast_id IS NULL) AS n_removed,
       count(*) FILTER (former.forecast_id IS NOT NULL AND edited.forecast_id IS NOT NULL
                        AND (former.conditions, former.temp_c) IS DISTINCT FROM (edited.conditions, edited.temp_c))
       AS n_changed
FROM latest_per_zone former FULL JOIN edited USING (zone_id, forecast_date)
WHERE zone_id IN (SELECT zone_id FROM zones JOIN zone_info USING (zone_id))
GROUP BY forecast_date
HAVING n_added + n_removed + n_changed > 0
