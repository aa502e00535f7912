WITH failures AS (
    SELECT regexp_extract(message, '(?s)^Fetch failed for (.*?): ([^\n]*)', ['city', 'cause']) AS found
    FROM log_lines
    WHERE regexp_matches(message, '(?s)^Fetch failed for .*: ')
), counted AS (
    SELECT found.cause AS cause, found.city AS city, count(*) AS n_lines FROM failures GROUP BY ALL
)
SELECT cause, row_number() OVER (PARTITION BY cause ORDER BY n_lines DESC, city)::INTEGER AS place, city, n_lines,
       sum(n_lines) OVER (PARTITION BY cause)::BIGINT AS cause_total
FROM counted
QUALIFY place <= 10
