SELECT zone_id, city,
       'http://weather.example/' || replace(url_encode(city), '%2F', '/') || '?format=j1' AS url,
       CASE WHEN city IS NULL THEN 'missing_city' END AS error_kind
FROM zones
