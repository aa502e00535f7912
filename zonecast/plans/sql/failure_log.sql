-- uses: observations
SELECT seq, zone_id, error_kind,
       'Fetch failed for ' || coalesce(city, '') || ': ' || coalesce(error, error_kind) AS message,
       run_at AS logged_at
FROM observations
WHERE error_kind IS NOT NULL
