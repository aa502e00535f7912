-- uses: import_objects, apply_defaults, highest_ids
WITH judged AS (
    SELECT line_id, dest,
           CASE WHEN document IS NULL THEN 'bad_json'
                WHEN origin = 'invalid' OR json_type(document, '$.message') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
                ELSE 'loaded' END AS status
    FROM import_objects LEFT JOIN apply_defaults USING (line_id, dest)
    WHERE dest = 'log_lines'
)
SELECT line_id, dest, status,
       if(status = 'loaded', highest + row_number() OVER (PARTITION BY status ORDER BY line_id), NULL) AS new_id
FROM judged JOIN highest_ids USING (dest)
