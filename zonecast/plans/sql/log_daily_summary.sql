SELECT logged_at::DATE AS log_date,
       CASE WHEN regexp_full_match(message, 'Forecast added for zone [0-9]{1,18}') THEN 'insert_audit'
            WHEN starts_with(message, 'Fetch failed for ') THEN 'fetch_failure'
            WHEN regexp_full_match(message, 'Mailing done, recipients: [0-9]{1,9}') THEN 'send_success'
            WHEN starts_with(message, 'Mailing failed: ') THEN 'send_failure'
            ELSE 'other' END AS kind,
       count(*) AS n_lines,
       sum(try_cast(regexp_extract(message, '^Mailing done, recipients: ([0-9]{1,9})$', 1) AS BIGINT))::BIGINT
       AS n_recipients
FROM log_lines
GROUP BY ALL
