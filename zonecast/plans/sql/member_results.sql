-- uses: distinct_receipts
SELECT channel, fire_at, member_id, bool_or(error IS NULL) AS accepted, max(sent_at) AS last_sent_at,
       first(error ORDER BY sent_at, error) FILTER (error IS NOT NULL) AS first_error,
       first(error ORDER BY sent_at DESC, error) FILTER (error IS NOT NULL) AS last_error
FROM distinct_receipts
GROUP BY ALL
