-- uses: readings
WITH points AS (
    SELECT zone_id, temp_c, forecast_date - max(forecast_date) OVER (PARTITION BY zone_id) - 1 AS day FROM readings
), fitted AS (
    SELECT zone_id, count(*) AS n_readings,
           regr_slope(temp_c, day) AS slope_c_per_day, regr_intercept(temp_c, day) AS next_day_c
    FROM points
    GROUP BY zone_id
    HAVING n_readings >= 10
)
SELECT zone_id, n_readings, slope_c_per_day, next_day_c,
       sqrt(avg(pow(next_day_c + slope_c_per_day * day - temp_c, 2))) AS rmse_c
FROM fitted JOIN points USING (zone_id)
GROUP BY ALL
