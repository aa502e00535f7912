-- uses: decode_notifications
SELECT forecast_id, forecasts.zone_id, forecasts.forecast_date, count(seq) AS n_other
FROM forecasts LEFT JOIN decode_notifications USING (forecast_id)
WHERE forecasts.forecast_date BETWEEN (SELECT min(ts)::DATE FROM decode_notifications)
                                  AND (SELECT max(ts)::DATE FROM decode_notifications)
GROUP BY ALL
HAVING count(*) FILTER (op = 'INSERT') = 0
