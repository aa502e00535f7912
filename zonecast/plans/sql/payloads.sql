-- uses: distinct_notifications
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document,
           document ->> 'forecast_date' AS day, document ->> 'recorded_at' AS moment
    FROM distinct_notifications
)
SELECT seq, channel, ts,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN document IS NULL THEN 'raw' ELSE 'ok' END AS status,
       if(json_type(document, '$.op') = 'VARCHAR', document ->> 'op', NULL) AS op,
       if(json_type(document, '$.table_name') = 'VARCHAR', document ->> 'table_name', NULL) AS table_name,
       if(json_type(document, '$.zone_id') LIKE '%BIGINT', try_cast(document ->> 'zone_id' AS BIGINT), NULL)
       AS zone_id,
       if(json_type(document, '$.forecast_id') LIKE '%BIGINT', try_cast(document ->> 'forecast_id' AS BIGINT), NULL)
       AS forecast_id,
       if(regexp_full_match(day, '\d{4}-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS forecast_date,
       if(regexp_full_match(moment, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)'),
          timezone('UTC', try_cast(regexp_replace(replace(moment, ',', '.'), '(T.{5})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)),
          NULL) AS recorded_at,
       if(status = 'raw', payload, NULL) AS raw_payload
FROM documents
