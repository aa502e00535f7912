SELECT member_id, lower(trim(email, ' ')) AS address FROM members WHERE trim(email, ' ') <> ''
