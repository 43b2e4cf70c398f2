-- Mean temperature and humidity per country and UTC hour of day.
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
)
SELECT country, CAST(hour(validdate) AS INTEGER) AS hour, avg(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS avg_temp,
    avg(CASE WHEN relative_humidity_2m__p <> -999 THEN relative_humidity_2m__p END) AS avg_humidity, count(*) AS observations
FROM located GROUP BY ALL
