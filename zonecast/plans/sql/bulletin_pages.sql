-- uses: sections
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY label ORDER BY zone_id, info_id) + 19) // 20 AS page_no
    FROM sections
    WHERE report_date = DATE '2024-02-29'
)
SELECT label, page_no, count(*)::INTEGER AS n_sections,
       if(bool_or(html IS NULL), NULL,
          '<div><h1>Morning bulletin</h1>' || string_agg(html, '' ORDER BY position) || '</div>') AS html
FROM paged
GROUP BY label, page_no
