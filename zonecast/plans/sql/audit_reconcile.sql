WITH mentions (zone_id, audit_date, is_line) AS (
    SELECT regexp_extract(message, '[0-9]+')::BIGINT, logged_at::DATE, true
    FROM log_lines
    WHERE regexp_full_match(message, 'Forecast added for zone [0-9]{1,18}')
    UNION ALL
    SELECT zone_id, forecast_date, false FROM forecasts WHERE zone_id IS NOT NULL
)
SELECT zone_id, audit_date, count(*) FILTER (NOT is_line) AS n_forecasts, count(*) FILTER (is_line) AS n_lines
FROM mentions
WHERE audit_date BETWEEN (SELECT min(logged_at)::DATE FROM log_lines) AND (SELECT max(logged_at)::DATE FROM log_lines)
GROUP BY ALL
HAVING n_forecasts <> n_lines
