-- uses: burst_events
SELECT channel, fire_at, min(ts) AS first_at, max(ts) AS last_at, count(*) AS n_events FROM burst_events GROUP BY ALL
