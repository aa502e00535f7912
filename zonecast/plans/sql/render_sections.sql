-- uses: sections
SELECT report_date, info_id, zone_id, html FROM sections
