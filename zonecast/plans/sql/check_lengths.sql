WITH cells (table_name, column_name, row_id, text, longest) AS (
    SELECT 'zones', 'label', zone_id, label, 10 FROM zones
    UNION ALL SELECT 'zones', 'country', zone_id, country, 150 FROM zones
    UNION ALL SELECT 'zones', 'city', zone_id, city, 100 FROM zones
    UNION ALL SELECT 'members', 'name', member_id, name, 100 FROM members
    UNION ALL SELECT 'members', 'email', member_id, email, 100 FROM members
    UNION ALL SELECT 'forecasts', 'conditions', forecast_id, conditions, 100 FROM forecasts
)
SELECT table_name, column_name, row_id, length(text)::INTEGER AS n_chars,
       if(length(rtrim(text, ' ')) > longest, 'rejected', 'trimmed') AS verdict,
       if(verdict = 'trimmed', left(text, longest), NULL) AS accepted_value
FROM cells
WHERE length(text) > longest
