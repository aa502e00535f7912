-- uses: row_history
WITH ends AS (
    SELECT forecast_id, first(former ORDER BY seq) AS at_first, last(image ORDER BY seq) AS at_last,
           coalesce(at_last, at_first) AS shown, count(*) AS n_edits
    FROM row_history
    WHERE seq IS NOT NULL
    GROUP BY forecast_id
)
SELECT forecast_id,
       CASE WHEN at_first IS NULL THEN 'INSERT' WHEN at_last IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
       shown.zone_id, shown.forecast_date, shown.conditions, shown.temp_c, n_edits
FROM ends
WHERE at_first IS DISTINCT FROM at_last
