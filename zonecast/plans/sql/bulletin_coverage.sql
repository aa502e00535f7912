-- uses: calendar, latest_per_zone
WITH flags AS (
    SELECT report_date,
           EXISTS (FROM latest_per_zone held WHERE held.zone_id = days.zone_id AND forecast_date = report_date)
           AS has_forecast,
           EXISTS (FROM zone_info WHERE zone_info.zone_id = days.zone_id) AS has_info
    FROM (SELECT zone_id, unnest((SELECT list(report_date) FROM calendar)) AS report_date FROM zones) days
)
SELECT report_date,
       count(*) FILTER (has_forecast AND has_info) AS n_shown,
       count(*) FILTER (NOT has_forecast AND has_info) AS n_no_forecast,
       count(*) FILTER (has_forecast AND NOT has_info) AS n_no_info,
       count(*) FILTER (NOT has_forecast AND NOT has_info) AS n_neither
FROM calendar LEFT JOIN flags USING (report_date)
GROUP BY report_date
