-- uses: readings
WITH sides AS (SELECT *, unnest(['warmest', 'coldest']) AS side FROM readings JOIN zones USING (zone_id))
SELECT forecast_date, side,
       row_number() OVER (
           PARTITION BY forecast_date, side ORDER BY if(side = 'warmest', -temp_c, temp_c), zone_id
       )::INTEGER AS place,
       zone_id, label, city, temp_c
FROM sides
QUALIFY place <= 5
