-- uses: readings
SELECT zone_id, avg(temp_c) AS mean_c, stddev_pop(temp_c) AS spread_c FROM readings GROUP BY ALL HAVING count(*) >= 10
