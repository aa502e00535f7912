-- uses: debounce
WITH bursts AS (
    SELECT fire_at, lead(fire_at, 1, 'infinity') OVER (ORDER BY fire_at) AS next_at
    FROM debounce
    WHERE channel = 'bulletin_mail'
), tried AS (
    SELECT fire_at, member_id IN (SELECT member_id FROM members) AS is_member,
           count(*) FILTER (error IS NULL) AS accepted, count(error) AS errors
    FROM (SELECT DISTINCT * FROM burst_receipts WHERE channel = 'bulletin_mail')
    JOIN bursts ON timezone('UTC', started_at) >= fire_at AND timezone('UTC', started_at) < next_at
    GROUP BY fire_at, member_id
), counted AS (
    SELECT fire_at, count(*) FILTER (is_member AND accepted = 1) AS n_once,
           count(*) FILTER (is_member AND accepted > 1) AS n_doubled,
           count(*) FILTER (is_member AND accepted = 0) AS n_refused,
           (SELECT count(*) FROM members) - count(*) FILTER (is_member) AS n_untried,
           count(*) FILTER (NOT is_member) AS n_strangers,
           coalesce(sum(accepted), 0)::BIGINT AS n_accepted, coalesce(sum(errors), 0)::BIGINT AS n_errors
    FROM bursts LEFT JOIN tried USING (fire_at)
    GROUP BY fire_at
), logged AS (
    SELECT fire_at, bool_or(starts_with(message, 'Mailing failed: ')) AS failed,
           sum(try_cast(regexp_extract(message, '^Mailing done, recipients: ([0-9]+)', 1) AS BIGINT)) AS recipients
    FROM bursts JOIN log_lines ON logged_at >= fire_at AND logged_at < next_at
    WHERE starts_with(message, 'Mailing failed: ') OR regexp_full_match(message, 'Mailing done, recipients: [0-9]{1,9}')
    GROUP BY fire_at
)
SELECT counted.*, coalesce(recipients, 0)::BIGINT AS logged_recipients,
       CASE WHEN failed IS NULL AND n_accepted + n_errors = 0 THEN 'silent'
            WHEN failed IS NULL THEN 'unlogged'
            WHEN n_accepted + n_errors = 0 THEN 'no_receipts'
            WHEN failed AND n_errors > 0 THEN 'agrees'
            WHEN NOT failed AND n_errors = 0 AND logged_recipients = n_accepted THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM counted LEFT JOIN logged USING (fire_at)
