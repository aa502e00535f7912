-- uses: debounce
WITH bursts AS (
    SELECT fire_at, n_events, lead(fire_at, 1, 'infinity') OVER (ORDER BY fire_at) AS next_at
    FROM debounce
    WHERE channel = 'bulletin_mail'
), outcomes AS (
    SELECT logged_at, starts_with(message, 'Mailing failed: ') AS failed
    FROM log_lines
    WHERE failed OR regexp_full_match(message, 'Mailing done, recipients: [0-9]{1,9}')
)
SELECT fire_at, n_events, count(*) FILTER (NOT failed) AS n_successes, count(*) FILTER (failed) AS n_failures,
       min(logged_at) AS first_logged_at,
       CASE count(failed) WHEN 0 THEN 'unlogged' WHEN 1 THEN 'logged' ELSE 'repeated' END AS finding
FROM bursts LEFT JOIN outcomes ON logged_at >= fire_at AND logged_at < next_at
GROUP BY fire_at, n_events
