-- uses: readings
WITH countries AS (
    SELECT DISTINCT zone_id, trim(piece, ' ') AS country
    FROM (SELECT zone_id, unnest(string_split(country, '/')) AS piece FROM zones)
    WHERE trim(piece, ' ') <> ''
), counted (level, country, month_start, zone_id, temp_c) AS (
    SELECT 'country_month', country, month_start, zone_id, temp_c FROM readings JOIN countries USING (zone_id)
    UNION ALL SELECT 'country', country, NULL, zone_id, temp_c FROM readings JOIN countries USING (zone_id)
    UNION ALL SELECT 'all', NULL, NULL, zone_id, temp_c FROM readings SEMI JOIN countries USING (zone_id)
)
SELECT level, country, month_start, count(DISTINCT zone_id) AS n_zones, count(*) AS n_readings,
       min(temp_c) AS min_c, max(temp_c) AS max_c, avg(temp_c) AS mean_c
FROM counted
GROUP BY ALL
