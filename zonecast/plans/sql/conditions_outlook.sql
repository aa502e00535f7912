-- uses: latest_per_zone
WITH RECURSIVE states AS (
    SELECT zone_id, forecast_date, lower(trim(conditions, ' ')) AS state
    FROM latest_per_zone
    WHERE trim(conditions, ' ') <> ''
), observed AS (
    SELECT today.state AS from_state, tomorrow.state AS to_state,
           count(*) / sum(count(*)) OVER (PARTITION BY today.state) AS probability
    FROM states today
    JOIN states tomorrow ON tomorrow.zone_id = today.zone_id AND tomorrow.forecast_date = today.forecast_date + 1
    GROUP BY today.state, tomorrow.state
), steps AS (
    SELECT * FROM observed
    UNION ALL
    SELECT DISTINCT state, state, 1 FROM states ANTI JOIN observed ON from_state = state
), outlook AS (
    SELECT from_state, 1 AS days_ahead, to_state, probability FROM steps
    UNION ALL
    SELECT outlook.from_state, days_ahead + 1, steps.to_state, sum(outlook.probability * steps.probability)
    FROM outlook JOIN steps ON steps.from_state = outlook.to_state
    WHERE days_ahead < 7
    GROUP BY ALL
)
SELECT * FROM outlook
