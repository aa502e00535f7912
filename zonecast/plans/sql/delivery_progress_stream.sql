-- uses: member_results
SELECT channel, fire_at,
       count(members.member_id) FILTER (accepted) AS n_accepted,
       count(members.member_id) FILTER (NOT accepted) AS n_refused,
       (SELECT count(*) FROM members) - count(members.member_id) AS n_waiting,
       max(last_sent_at) FILTER (members.member_id IS NOT NULL) AS last_sent_at
FROM member_results LEFT JOIN members ON members.member_id = member_results.member_id
GROUP BY channel, fire_at
