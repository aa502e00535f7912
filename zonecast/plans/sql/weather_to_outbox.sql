-- uses: observations, latest_per_zone
WITH writes AS (
    SELECT *, run_at - lag(run_at) OVER (ORDER BY run_at) AS gap FROM observations WHERE error_kind IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 2 SECOND) OVER (ORDER BY run_at) AS burst_no FROM writes
), bursts AS (
    SELECT max(run_at) + INTERVAL 2 SECOND AS fire_at, count(*) AS n_writes FROM numbered GROUP BY burst_no
), versions AS (
    SELECT zone_id, forecast_date, seq, run_at, conditions, temp_c FROM writes
    UNION ALL
    SELECT zone_id, forecast_date, NULL, NULL, conditions, temp_c FROM latest_per_zone
), shown AS (
    SELECT fire_at, zone_id, conditions, temp_c
    FROM bursts JOIN versions ON forecast_date = fire_at::DATE
    WHERE run_at IS NULL OR run_at < fire_at
    QUALIFY row_number() OVER (PARTITION BY fire_at, zone_id ORDER BY seq DESC NULLS LAST) = 1
), rendered AS (
    SELECT fire_at, info_id,
           '<h2>' || label || ' - ' || city || '</h2><p>' || country || '</p><p>' || summary || '</p><p>' || trivia
           || '</p><p>' || conditions || ' (' || temp_c || ' C)</p><img src="' || image_url || '" alt="' || city
           || '"><a href="' || video_url || '">video</a><hr>' AS html
    FROM shown JOIN zones USING (zone_id) JOIN zone_info USING (zone_id)
)
SELECT fire_at, fire_at::DATE AS report_date, n_writes, count(info_id) AS n_sections,
       if(count(html) < n_sections, NULL,
          length('<div><h1>Morning bulletin</h1></div>') + coalesce(sum(length(html)), 0))::BIGINT AS body_chars,
       (SELECT count(*) FROM members) AS n_messages
FROM bursts LEFT JOIN rendered USING (fire_at)
GROUP BY fire_at, n_writes
