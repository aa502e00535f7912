-- uses: highest_ids
SELECT line_id, dest, highest + row_number() OVER (PARTITION BY dest ORDER BY line_id) AS new_id
FROM import_lines LEFT JOIN highest_ids USING (dest)
