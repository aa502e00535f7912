WITH links (info_id, column_name, url) AS (
    SELECT info_id, 'image_url', image_url FROM zone_info
    UNION ALL SELECT info_id, 'video_url', video_url FROM zone_info
)
SELECT *,
       CASE WHEN coalesce(url, '') = '' THEN 'missing'
            WHEN NOT regexp_matches(url, '^[hH][tT][tT][pP][sS]?://[a-zA-Z0-9]') THEN 'bad_start'
            WHEN regexp_matches(url, '[\x00-\x20"<>]') THEN 'unsafe_character' END AS problem
FROM links
WHERE problem IS NOT NULL
