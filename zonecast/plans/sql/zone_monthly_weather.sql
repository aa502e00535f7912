-- uses: readings
WITH usual AS (
    SELECT zone_id, month_start, lower(trim(conditions, ' ')) AS usual_conditions
    FROM readings
    WHERE trim(conditions, ' ') <> ''
    GROUP BY zone_id, month_start, usual_conditions
    QUALIFY row_number() OVER (PARTITION BY zone_id, month_start ORDER BY count(*) DESC, usual_conditions) = 1
)
SELECT zone_id, month_start, count(*)::INTEGER AS n_days, min(temp_c) AS min_c, max(temp_c) AS max_c,
       avg(temp_c) AS mean_c, median(temp_c) AS median_c, usual_conditions
FROM readings LEFT JOIN usual USING (zone_id, month_start)
GROUP BY ALL
