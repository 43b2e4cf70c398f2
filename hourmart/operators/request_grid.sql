-- Active locations times the hours of the next load window (clock 2025-01-01 00:30).
WITH b AS (SELECT max(validdate) + INTERVAL 1 HOUR AS ws, TIMESTAMP '2025-01-01 00:00:00' AS we FROM weather_raw)
SELECT l.id, l.latitude, l.longitude, unnest(generate_series(b.ws, b.we, INTERVAL 1 HOUR)) AS validdate
FROM location_parameters l, b WHERE l.active = 'Yes' AND b.ws < b.we
