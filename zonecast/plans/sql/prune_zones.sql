-- uses: zone_delete_check
SELECT zones.* FROM zones JOIN zone_delete_check USING (zone_id) WHERE NOT deletable
