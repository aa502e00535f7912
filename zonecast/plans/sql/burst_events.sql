-- uses: distinct_notifications
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY channel ORDER BY ts) AS gap FROM distinct_notifications
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 2 SECOND) OVER (PARTITION BY channel ORDER BY ts) AS burst_no FROM gaps
)
SELECT seq, channel, ts, max(ts) OVER (PARTITION BY channel, burst_no) + INTERVAL 2 SECOND AS fire_at FROM numbered
