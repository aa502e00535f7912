-- uses: addresses
SELECT member_id, address, count(*) OVER mailbox AS n_members, min(member_id) OVER mailbox AS keep_member_id
FROM addresses
WINDOW mailbox AS (PARTITION BY address)
QUALIFY n_members > 1
