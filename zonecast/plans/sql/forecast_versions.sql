-- uses: row_history
WITH alterations AS (
    SELECT *, lead(seq) OVER later AS to_seq, lead(run_at) OVER later AS valid_to
    FROM row_history
    WHERE image IS DISTINCT FROM former
    WINDOW later AS (PARTITION BY forecast_id ORDER BY seq NULLS FIRST)
)
SELECT forecast_id, row_number() OVER (PARTITION BY forecast_id ORDER BY seq NULLS FIRST) AS version_no,
       image.zone_id, image.forecast_date, image.conditions, image.temp_c,
       seq AS from_seq, run_at AS valid_from, to_seq, valid_to
FROM alterations
WHERE image IS NOT NULL
