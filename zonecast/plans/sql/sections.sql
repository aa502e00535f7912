-- uses: latest_per_zone
SELECT forecast_date AS report_date,
       row_number() OVER (PARTITION BY forecast_date ORDER BY label NULLS LAST, zone_id, info_id) AS position,
       zone_id, info_id, label, country, city, conditions, temp_c, summary, trivia, image_url, video_url, forecast_id,
       '<h2>' || label || ' - ' || city || '</h2><p>' || country || '</p><p>' || summary || '</p><p>' || trivia
       || '</p><p>' || conditions || ' (' || temp_c || ' C)</p><img src="' || image_url || '" alt="' || city
       || '"><a href="' || video_url || '">video</a><hr>' AS html
FROM latest_per_zone JOIN zones USING (zone_id) JOIN zone_info USING (zone_id)
