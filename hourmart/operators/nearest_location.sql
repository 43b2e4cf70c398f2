-- Nearest configured location of each unconfigured delivered pair, by brute force.
WITH orphans AS (
    SELECT DISTINCT lat, lon FROM provider_rows p
    WHERE NOT EXISTS (SELECT 1 FROM location_parameters l WHERE l.latitude = p.lat AND l.longitude = p.lon)
),
d AS (
    SELECT o.lat, o.lon, l.id,
        2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(l.latitude - o.lat) / 2), 2)
            + cos(radians(o.lat)) * cos(radians(l.latitude)) * pow(sin(radians(l.longitude - o.lon) / 2), 2))))) AS distance_km
    FROM orphans o, location_parameters l
    WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
)
SELECT lat, lon, id, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, id) = 1
