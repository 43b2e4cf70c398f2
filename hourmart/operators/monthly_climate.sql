-- Monthly climate per country over the newest deliveries at configured coordinates.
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
SELECT country, CAST(date_trunc('month', validdate) AS DATE) AS month, count(*) AS observations,
    avg(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS avg_temp, sum(CASE WHEN precip_1h__mm <> -999 THEN precip_1h__mm END) AS total_precip,
    count(CASE WHEN CASE WHEN precip_1h__mm <> -999 THEN precip_1h__mm END > 0 THEN 1 END) AS rain_hours,
    avg(CASE WHEN relative_humidity_2m__p <> -999 THEN relative_humidity_2m__p END) AS avg_humidity, avg(CASE WHEN msl_pressure__hpa <> -999 THEN msl_pressure__hpa END) AS avg_pressure
FROM located
GROUP BY country, CAST(date_trunc('month', validdate) AS DATE)
