-- uses: sections
WITH listed AS (
    SELECT info_id, zone_id,
           [label, city, country, summary, trivia, conditions, temp_c::VARCHAR, image_url, video_url] AS raw,
           [replace(replace(replace(replace(replace(coalesce(text, ''),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') FOR text IN raw] AS safe
    FROM sections
    WHERE report_date = DATE '2024-02-28'
)
SELECT info_id, zone_id,
       format('<h2>{} - {}</h2><p>{}</p><p>{}</p><p>{}</p><p>{} ({} C)</p><img src="{}" alt="{}">'
              || '<a href="{}">video</a><hr>',
              safe[1], safe[2], safe[3], safe[4], safe[5], safe[6], safe[7], safe[8], safe[2], safe[9]) AS html,
       (9 - list_count(raw))::INTEGER AS n_blank
FROM listed
