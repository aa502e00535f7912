-- uses: distinct_responses
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM distinct_responses
), fields AS (
    SELECT *,
           json_type(document, '$.current_condition[0].lang_pt[0].value') AS description_type,
           json_extract_string(document, '$.current_condition[0].lang_pt[0].value') AS description,
           json_type(document, '$.current_condition[0].temp_C') AS degrees_type,
           json_extract_string(document, '$.current_condition[0].temp_C') AS degrees
    FROM documents
), numbers AS (
    SELECT *,
           CASE WHEN degrees_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(trunc(try_cast(degrees AS DOUBLE)) AS INTEGER)
                WHEN degrees_type = 'VARCHAR' AND regexp_full_match(degrees, ' *[+-]?[0-9]+ *')
                THEN try_cast(degrees AS INTEGER) END AS number
    FROM fields
), judged AS (
    SELECT numbers.*, city,
           CASE WHEN error IS NOT NULL THEN 'transport'
                WHEN document IS NULL THEN 'bad_json'
                WHEN degrees_type IS NULL OR coalesce(description_type, '') NOT IN ('VARCHAR', 'NULL')
                THEN 'missing_field'
                WHEN number IS NULL THEN 'bad_temperature'
                WHEN length(rtrim(description, ' ')) > 100 THEN 'too_long'
                WHEN zones.zone_id IS NULL THEN 'unknown_zone' END AS error_kind
    FROM numbers LEFT JOIN zones ON zones.zone_id = numbers.zone_id
)
SELECT seq, zone_id, city, run_at, run_at::DATE AS forecast_date, error, error_kind,
       CASE WHEN error_kind IS NULL THEN left(description, 100) END AS conditions,
       CASE WHEN error_kind IS NULL THEN number END AS temp_c
FROM judged
