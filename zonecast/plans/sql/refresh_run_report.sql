-- uses: observations
SELECT run_at, count(*) AS n_responses,
       count(*) FILTER (error_kind IS NULL) AS n_usable,
       count(*) FILTER (error_kind = 'transport') AS n_transport,
       count(*) FILTER (error_kind = 'bad_json') AS n_bad_json,
       count(*) FILTER (error_kind = 'missing_field') AS n_missing_field,
       count(*) FILTER (error_kind = 'bad_temperature') AS n_bad_temperature,
       count(*) FILTER (error_kind = 'too_long') AS n_too_long,
       count(*) FILTER (error_kind = 'unknown_zone') AS n_unknown_zone,
       count(DISTINCT zones.zone_id) FILTER (error_kind IS NULL) AS n_zones_written,
       (SELECT count(*) FROM zones) - count(DISTINCT zones.zone_id) AS n_zones_skipped
FROM observations LEFT JOIN zones ON zones.zone_id = observations.zone_id
GROUP BY run_at
