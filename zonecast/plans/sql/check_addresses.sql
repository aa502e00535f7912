-- uses: ordered_recipients
SELECT member_id, send_order, recipient,
       if(coalesce(trim(recipient, ' '), '') = '', 'missing', 'malformed') AS problem,
       (SELECT count(*) FROM members) - send_order AS n_behind
FROM ordered_recipients
WHERE NOT regexp_full_match(coalesce(recipient, ''), ' *[^@\x00-\x20]+@[^@\x00-\x20]+ *')
