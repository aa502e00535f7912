-- uses: observations, latest_per_zone
WITH answers AS (
    SELECT * FROM observations
    WHERE forecast_date = DATE '2024-02-29'
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY seq DESC) = 1
), judged AS (
    SELECT zone_id, conditions, temp_c,
           CASE WHEN zones.city IS NULL THEN 'missing_city' WHEN seq IS NULL THEN 'transport' ELSE error_kind END
           AS failure
    FROM zones LEFT JOIN answers USING (zone_id)
)
SELECT judged.zone_id,
       CASE WHEN failure IS NOT NULL THEN 'failed' WHEN forecast_id IS NULL THEN 'inserted' ELSE 'updated' END
       AS action,
       failure AS error_kind,
       forecast_id AS stored_id,
       if(failure IS NULL, judged.conditions, kept.conditions) AS conditions,
       if(failure IS NULL, judged.temp_c, kept.temp_c) AS temp_c
FROM judged
LEFT JOIN latest_per_zone kept ON kept.zone_id = judged.zone_id AND forecast_date = DATE '2024-02-29'
