-- Readings more than four population standard deviations from the location mean.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
long AS (
    SELECT lat, lon, validdate, 'temperature' AS measure, t_2m__c AS value FROM obs
    UNION ALL SELECT lat, lon, validdate, 'humidity', relative_humidity_2m__p FROM obs
    UNION ALL SELECT lat, lon, validdate, 'pressure', msl_pressure__hpa FROM obs
    UNION ALL SELECT lat, lon, validdate, 'wind_speed', wind_speed_2m__kmh FROM obs
),
valid AS (SELECT * FROM long WHERE value <> -999),
stats AS (SELECT *, avg(value) OVER w AS m, stddev_pop(value) OVER w AS sd FROM valid WINDOW w AS (PARTITION BY lat, lon, measure))
SELECT lat, lon, validdate, measure, value, (value - m) / sd AS z FROM stats WHERE sd > 0 AND abs(value - m) > 4 * sd
