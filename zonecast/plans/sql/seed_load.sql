-- uses: import_objects, highest_ids
WITH rules (dest, name, longest) AS (
    VALUES ('zones', 'label', 10), ('zones', 'country', 150), ('zones', 'city', 100),
           ('members', 'name', 100), ('members', 'email', 100),
           ('zone_info', 'zone_id', NULL), ('zone_info', 'summary', NULL), ('zone_info', 'trivia', NULL),
           ('zone_info', 'image_url', NULL), ('zone_info', 'video_url', NULL)
), cells AS (
    SELECT *, json_type(document, '$.' || name) AS kind, json_extract_string(document, '$.' || name) AS text,
           CASE WHEN name = 'zone_id' AND kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS zone_id
    FROM import_objects JOIN rules USING (dest)
), checked AS (
    SELECT line_id, dest, max(zone_id) AS named_zone,
           CASE WHEN max(document) IS NULL THEN 'bad_json'
                WHEN bool_or(kind <> 'NULL' AND if(name = 'zone_id', zone_id IS NULL, kind <> 'VARCHAR'))
                THEN 'bad_type'
                WHEN bool_or(length(rtrim(text, ' ')) > longest) THEN 'too_long' END AS problem
    FROM cells
    GROUP BY line_id, dest
), all_zones AS (
    SELECT zone_id FROM zones
    UNION ALL
    SELECT highest + row_number() OVER () FROM checked JOIN highest_ids USING (dest)
    WHERE dest = 'zones' AND problem IS NULL
), judged AS (
    SELECT line_id, dest,
           coalesce(problem, if(named_zone IS NOT NULL AND zone_id IS NULL, 'unknown_zone', 'loaded')) AS status
    FROM checked LEFT JOIN all_zones ON zone_id = named_zone
)
SELECT line_id, dest, status,
       if(status = 'loaded', highest + row_number() OVER (PARTITION BY dest, status ORDER BY line_id), NULL) AS new_id
FROM judged JOIN highest_ids USING (dest)
