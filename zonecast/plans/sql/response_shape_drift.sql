-- uses: distinct_responses
WITH objects AS (
    SELECT run_at, json_extract(CASE WHEN json_valid(body) THEN body END, '$.current_condition[0]') AS weather
    FROM distinct_responses
    WHERE error IS NULL
), fields AS (
    SELECT run_at, unnest(json_keys(weather)) AS field_name, unnest(json_type(weather, '$.*')) AS kind
    FROM objects
    WHERE json_type(weather) = 'OBJECT'
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_responses, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM fields
GROUP BY ALL
