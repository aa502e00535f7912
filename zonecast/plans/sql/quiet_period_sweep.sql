-- uses: distinct_notifications
WITH gaps AS (
    SELECT channel, epoch_us(ts) AS at_us, at_us - lag(at_us) OVER (PARTITION BY channel ORDER BY ts) AS gap_us,
           unnest([500, 2000, 10000, 60000, 3600000]) AS quiet_ms
    FROM distinct_notifications
), numbered AS (
    SELECT *, quiet_ms::BIGINT * 1000 AS quiet_us,
           count(*) FILTER (gap_us >= quiet_us) OVER (PARTITION BY channel, quiet_ms ORDER BY at_us) AS burst_no
    FROM gaps
), bursts AS (
    SELECT channel, quiet_ms, count(*) AS n_events, max(at_us + quiet_us) - min(at_us) AS wait_us
    FROM numbered
    GROUP BY channel, quiet_ms, burst_no
)
SELECT channel, quiet_ms, count(*) AS n_bursts, max(n_events) AS max_events, max(wait_us) AS max_wait_us,
       count(*) * (SELECT count(*) FROM members) AS n_messages
FROM bursts
GROUP BY channel, quiet_ms
