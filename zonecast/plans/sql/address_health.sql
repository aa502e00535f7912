-- uses: member_results
WITH looked_ahead AS (
    SELECT *, bool_or(accepted) OVER (PARTITION BY member_id ORDER BY fire_at DESC, channel DESC) AS recovers
    FROM member_results
)
SELECT member_id, count(fire_at) AS n_mailings, count(*) FILTER (NOT accepted) AS n_refused,
       count(*) FILTER (NOT recovers) AS refused_streak, max(fire_at) FILTER (accepted) AS last_accepted_at,
       refused_streak >= 3 AS suspend
FROM members LEFT JOIN looked_ahead USING (member_id)
GROUP BY member_id
