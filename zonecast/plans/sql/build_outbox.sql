-- uses: ordered_recipients, daily_bulletin
SELECT *, 'desk@bulletin.example' AS sender, 'Morning bulletin' AS subject,
       (SELECT if(bool_or(html IS NULL), NULL, sum(length(html))::BIGINT) FROM daily_bulletin) AS body_chars
FROM ordered_recipients
