-- Share of the 24 hours of each day delivered per active coordinate pair.
WITH coords AS (
    SELECT DISTINCT latitude, longitude FROM location_parameters
    WHERE active = 'Yes' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
hours AS (SELECT DISTINCT lat, lon, validdate FROM provider_rows)
SELECT c.latitude, c.longitude, CAST(h.validdate AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours, count(*) / 24.0 AS coverage
FROM hours h JOIN coords c ON h.lat = c.latitude AND h.lon = c.longitude
GROUP BY ALL
