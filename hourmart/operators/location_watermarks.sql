-- Latest hour landed by 2024-12-20 00:00 per active location.
SELECT l.id, l.latitude, l.longitude,
    (SELECT max(validdate) FROM provider_rows p WHERE p.lat = l.latitude AND p.lon = l.longitude
        AND p.received_at <= TIMESTAMP '2024-12-20 00:00:00') AS high_water_mark
FROM location_parameters l WHERE l.active = 'Yes'
