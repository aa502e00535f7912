-- uses: import_objects
WITH cells AS (
    SELECT line_id, dest, if(dest = 'forecasts', '$.forecast_date', '$.logged_at') AS path,
           json_type(document, path) AS kind, json_extract_string(document, path) AS text,
           try_cast(text AS TIMESTAMP) AS moment,
           if(dest = 'forecasts', strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m-%d %H:%M:%S')) AS spelled
    FROM import_objects
    WHERE dest IN ('forecasts', 'log_lines') AND document IS NOT NULL
), traced AS (
    SELECT line_id, dest,
           CASE WHEN kind IS NULL THEN 'default'
                WHEN kind = 'NULL' THEN 'explicit_null'
                WHEN kind = 'VARCHAR' AND year(moment) > 0 AND spelled = text THEN 'given'
                ELSE 'invalid' END AS origin,
           CASE origin WHEN 'default' THEN TIMESTAMP '2024-02-29 07:00:00' WHEN 'given' THEN moment END AS value
    FROM cells
)
SELECT line_id, dest, origin,
       if(dest = 'forecasts', value::DATE, NULL) AS forecast_date, if(dest = 'log_lines', value, NULL) AS logged_at
FROM traced
