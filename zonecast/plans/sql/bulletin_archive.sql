-- uses: assemble_bulletin
WITH documents AS (
    SELECT report_date, count(info_id) AS n_sections,
           if(bool_or(html IS NULL), NULL, string_agg(html, '' ORDER BY position)) AS body
    FROM assemble_bulletin
    GROUP BY report_date
)
SELECT report_date, n_sections, length(body) AS body_chars, md5(body) AS body_md5 FROM documents
