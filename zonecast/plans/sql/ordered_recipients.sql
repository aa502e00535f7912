SELECT member_id, row_number() OVER (ORDER BY name NULLS LAST, member_id) AS send_order, name, email AS recipient
FROM members
