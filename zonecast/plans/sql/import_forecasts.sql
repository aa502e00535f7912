-- uses: import_objects, apply_defaults, highest_ids, latest_per_zone
WITH typed AS (
    SELECT line_id, dest, forecast_date,
           if(json_type(document, '$.zone_id') LIKE '%BIGINT', try_cast(document ->> 'zone_id' AS BIGINT), NULL)
           AS zone_id,
           if(json_type(document, '$.temp_c') LIKE '%BIGINT', try_cast(document ->> 'temp_c' AS INTEGER), NULL)
           AS degrees,
           CASE WHEN document IS NULL THEN 'bad_json'
                WHEN origin = 'invalid'
                     OR json_type(document, '$.conditions') NOT IN ('VARCHAR', 'NULL')
                     OR (json_type(document, '$.zone_id') <> 'NULL' AND zone_id IS NULL)
                     OR (json_type(document, '$.temp_c') <> 'NULL' AND degrees IS NULL) THEN 'bad_type'
                WHEN length(rtrim(document ->> 'conditions', ' ')) > 100 THEN 'too_long' END AS problem
    FROM import_objects LEFT JOIN apply_defaults USING (line_id, dest)
    WHERE dest = 'forecasts'
)
SELECT line_id, dest,
       CASE WHEN problem IS NOT NULL THEN problem
            WHEN zone_id IS NOT NULL AND is_known IS NULL THEN 'unknown_zone'
            WHEN zone_id IS NULL OR forecast_date IS NULL THEN 'loaded'
            WHEN forecast_id IS NOT NULL OR line_id > min(line_id) OVER (PARTITION BY problem, zone_id, forecast_date)
            THEN 'zone_day_taken'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', highest + row_number() OVER (PARTITION BY problem ORDER BY line_id), NULL) AS new_id
FROM typed
JOIN highest_ids USING (dest)
LEFT JOIN (SELECT zone_id, true AS is_known FROM zones) USING (zone_id)
LEFT JOIN latest_per_zone USING (zone_id, forecast_date)
