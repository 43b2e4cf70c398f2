-- Undelivered hours inside each active coordinate pair's observed stretch.
WITH coords AS (
    SELECT DISTINCT latitude, longitude FROM location_parameters WHERE active = 'Yes' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
span AS (
    SELECT c.latitude, c.longitude, min(p.validdate) AS first, max(p.validdate) AS last
    FROM coords c JOIN provider_rows p ON p.lat = c.latitude AND p.lon = c.longitude GROUP BY ALL
),
grid AS (SELECT latitude, longitude, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS validdate FROM span)
SELECT g.latitude, g.longitude, g.validdate FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM provider_rows p WHERE p.lat = g.latitude AND p.lon = g.longitude AND p.validdate = g.validdate)
