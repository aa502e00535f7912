-- uses: debounce, sections, ordered_recipients
WITH mailings AS (
    SELECT fire_at, fire_at::DATE AS report_date, count(info_id) AS n_sections,
           if(count(html) < n_sections, NULL,
              length('<div><h1>Morning bulletin</h1></div>') + coalesce(sum(length(html)), 0))::BIGINT AS body_chars
    FROM debounce LEFT JOIN sections ON sections.report_date = fire_at::DATE
    WHERE channel = 'bulletin_mail'
    GROUP BY fire_at
), messages AS (
    SELECT *, unnest((SELECT list(fire_at) FROM mailings)) AS fire_at FROM ordered_recipients
)
SELECT fire_at, member_id, send_order, recipient, report_date, n_sections, body_chars
FROM messages JOIN mailings USING (fire_at)
