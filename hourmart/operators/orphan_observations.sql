-- Delivered coordinate pairs with no configured location.
SELECT lat, lon, count(*) AS rows, min(validdate) AS first_hour, max(validdate) AS last_hour
FROM provider_rows p
WHERE NOT EXISTS (SELECT 1 FROM location_parameters l WHERE l.latitude = p.lat AND l.longitude = p.lon)
GROUP BY lat, lon
