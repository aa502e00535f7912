SELECT DISTINCT * REPLACE (timezone('UTC', ts) AS ts) FROM notifications
