-- uses: latest_per_zone, calendar
SELECT zone_id, report_date, forecast_id, conditions, temp_c, (report_date - forecast_date)::INTEGER AS age_days
FROM latest_per_zone JOIN zones USING (zone_id) JOIN calendar ON forecast_date <= report_date
QUALIFY row_number() OVER (PARTITION BY zone_id, report_date ORDER BY forecast_date DESC) = 1
