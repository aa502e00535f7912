-- uses: decode_notifications
SELECT seq, zone_id, ts, count(log_id) AS n_lines, min(log_id) AS first_log_id
FROM decode_notifications
LEFT JOIN log_lines
    ON message = 'Forecast added for zone ' || zone_id AND logged_at BETWEEN ts - INTERVAL 30 MINUTE AND ts
WHERE op = 'INSERT' AND zone_id IS NOT NULL
GROUP BY ALL
