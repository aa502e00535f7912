WITH RECURSIVE marks AS (
    SELECT zone_id, ['place', label, lower(trim(city, ' '))] AS mark
    FROM zones WHERE label IS NOT NULL AND trim(city, ' ') <> ''
    UNION
    SELECT zone_id, ['image', image_url] FROM zone_info JOIN zones USING (zone_id) WHERE image_url <> ''
), reached (zone_id, other_id) AS (
    SELECT zone_id, zone_id FROM zones
    UNION
    SELECT reached.zone_id, far.zone_id
    FROM reached JOIN marks near ON near.zone_id = other_id JOIN marks far ON far.mark = near.mark
)
SELECT zone_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY zone_id
