SELECT DISTINCT * REPLACE (timezone('UTC', fire_at) AS fire_at, timezone('UTC', sent_at) AS sent_at) FROM receipts
