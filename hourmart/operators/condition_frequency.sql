-- Condition counts and shares per country and month.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
loc AS (
    SELECT latitude, longitude, country
    FROM location_parameters
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY id DESC) = 1
),
located AS (
    SELECT o.*, l.country FROM obs o JOIN loc l ON o.lat = l.latitude AND o.lon = l.longitude
),
named AS (
    SELECT lo.country, CAST(date_trunc('month', lo.validdate) AS DATE) AS month, wc.condition_description AS condition
    FROM located lo LEFT JOIN weather_conditions wc ON CAST(wc.id AS DOUBLE) = lo.weather_symbol_1h__idx
),
counts AS (SELECT country, month, condition, count(*) AS observations FROM named GROUP BY ALL)
SELECT country, month, condition, observations,
    observations / sum(observations) OVER (PARTITION BY country, month) AS share
FROM counts
