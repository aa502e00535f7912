-- uses: readings
SELECT today.zone_id, today.forecast_date, today.temp_c,
       count(*)::INTEGER AS n_baseline, avg(earlier.temp_c) AS baseline_c,
       if(today.temp_c > baseline_c, 'warm', 'cold') AS direction
FROM readings today
JOIN readings earlier
    ON earlier.zone_id = today.zone_id AND today.forecast_date - earlier.forecast_date BETWEEN 1 AND 14
GROUP BY today.zone_id, today.forecast_date, today.temp_c
HAVING count(*) >= 7 AND abs(sum(today.temp_c - earlier.temp_c)) >= 8 * count(*)
