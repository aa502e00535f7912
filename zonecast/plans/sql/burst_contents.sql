-- uses: burst_events, decode_notifications
SELECT fire_at,
       count(*) FILTER (op = 'INSERT') AS n_inserts,
       count(*) FILTER (op = 'UPDATE') AS n_updates,
       count(*) FILTER (op = 'DELETE') AS n_deletes,
       count(*) - n_inserts - n_updates - n_deletes AS n_other,
       count(DISTINCT zone_id) AS n_zones,
       count(*) FILTER (forecast_date = fire_at::DATE) AS n_today,
       n_today = 0 AS needless
FROM burst_events JOIN decode_notifications USING (seq)
GROUP BY fire_at
