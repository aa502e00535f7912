-- uses: sections
WITH today AS (SELECT position, zone_id, info_id, html FROM sections WHERE report_date = DATE '2024-02-29')
SELECT * FROM today
UNION ALL SELECT 0, NULL, NULL, '<div><h1>Morning bulletin</h1>'
UNION ALL SELECT count(*) + 1, NULL, NULL, '</div>' FROM today
