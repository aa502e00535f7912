SELECT line_id, dest,
       CASE WHEN json_valid(fields_json) THEN CASE WHEN json_type(fields_json) = 'OBJECT' THEN fields_json END END
       AS document
FROM import_lines
