-- uses: observations
WITH offsets AS (
    SELECT zone_id,
           CASE WHEN regexp_full_match(label, 'UTC[+-](0[0-9]|1[0-4])(:[0-5][0-9])?')
                THEN if(label[4] = '-', -1, 1) * (label[5:6]::INTEGER * 60 + ('0' || label[8:9])::INTEGER) END
           AS offset_minutes
    FROM zones
), dated AS (
    SELECT *, (run_at + to_minutes(coalesce(offset_minutes, 0)))::DATE AS local_date
    FROM observations JOIN offsets USING (zone_id)
    WHERE error_kind IS NULL
)
SELECT zone_id, local_date, offset_minutes, conditions, temp_c,
       count(*) OVER (PARTITION BY zone_id, local_date) AS n_responses
FROM dated
QUALIFY row_number() OVER (PARTITION BY zone_id, local_date ORDER BY seq DESC) = 1
