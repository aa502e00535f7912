-- uses: sections, calendar
SELECT report_date, position, zone_id, info_id, html FROM sections
UNION ALL
SELECT report_date, 0, NULL, NULL, '<div><h1>Morning bulletin</h1>' FROM calendar
UNION ALL
SELECT report_date, count(info_id) + 1, NULL, NULL, '</div>'
FROM calendar LEFT JOIN sections USING (report_date)
GROUP BY report_date
