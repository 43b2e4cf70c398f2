-- Latest observation at most three hours before each requested location-hour (clock 2025-01-01 00:30).
WITH b AS (SELECT max(validdate) + INTERVAL 1 HOUR AS ws, TIMESTAMP '2025-01-01 00:00:00' AS we FROM weather_raw),
req AS (
    SELECT l.id, l.latitude, l.longitude, unnest(generate_series(b.ws, b.we, INTERVAL 1 HOUR)) AS requested_hour
    FROM location_parameters l, b WHERE l.active = 'Yes' AND b.ws < b.we
),
obs AS (
    SELECT lat, lon, validdate, t_2m__c FROM provider_rows WHERE received_at <= TIMESTAMP '2025-01-01 00:30:00'
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
hits AS (
    SELECT r.id, r.requested_hour, o.validdate AS observed_hour, o.t_2m__c AS temperature
    FROM req r LEFT JOIN obs o ON o.lat = r.latitude AND o.lon = r.longitude
        AND o.validdate BETWEEN r.requested_hour - INTERVAL 3 HOUR AND r.requested_hour
)
SELECT id, requested_hour, observed_hour, temperature,
    CAST(epoch(requested_hour - observed_hour) / 3600 AS INTEGER) AS age_hours
FROM hits
QUALIFY row_number() OVER (PARTITION BY id, requested_hour ORDER BY observed_hour DESC NULLS LAST) = 1
