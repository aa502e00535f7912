-- uses: member_results, ordered_recipients
SELECT channel, fire_at,
       CASE WHEN (SELECT count(*) FROM members) = 0 THEN 'no_members'
            WHEN bool_or(first_error IS NOT NULL AND send_order IS NOT NULL) THEN 'failed'
            WHEN count(send_order) < (SELECT count(*) FROM members) THEN 'pending'
            ELSE 'sent' END AS status,
       count(send_order) FILTER (accepted) AS n_sent,
       min(send_order) FILTER (first_error IS NOT NULL) AS failed_order,
       first(first_error ORDER BY send_order) FILTER (first_error IS NOT NULL AND send_order IS NOT NULL)
       AS first_error
FROM member_results LEFT JOIN ordered_recipients USING (member_id)
GROUP BY channel, fire_at
