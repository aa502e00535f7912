-- uses: member_results
WITH results AS (
    SELECT * FROM member_results WHERE channel = 'bulletin_mail'
), meant AS (
    SELECT *, unnest((SELECT list(DISTINCT fire_at) FROM results)) AS fire_at FROM members
)
SELECT fire_at, member_id, email AS recipient, if(accepted IS NULL, 'no_receipt', 'refused') AS reason, last_error
FROM meant LEFT JOIN results USING (fire_at, member_id)
WHERE accepted IS NOT TRUE
