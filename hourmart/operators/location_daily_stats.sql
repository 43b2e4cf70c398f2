-- Daily statistics per delivered coordinate pair over the newest deliveries.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
modes AS (
    SELECT lat, lon, day, s AS main_condition
    FROM (
        SELECT lat, lon, CAST(validdate AS DATE) AS day, CAST(weather_symbol_1h__idx AS BIGINT) AS s, count(*) AS n
        FROM obs WHERE weather_symbol_1h__idx IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY lat, lon, day ORDER BY n DESC, s ASC) = 1
),
stats AS (
    SELECT lat, lon, CAST(validdate AS DATE) AS day, count(*) AS hours,
        min(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS min_temp,
        max(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS max_temp,
        avg(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS avg_temp,
        sum(CASE WHEN precip_1h__mm <> -999 THEN precip_1h__mm END) AS total_precip,
        avg(CASE WHEN relative_humidity_2m__p <> -999 THEN relative_humidity_2m__p END) AS avg_humidity,
        max(CASE WHEN wind_speed_2m__kmh <> -999 THEN wind_speed_2m__kmh END) AS max_wind
    FROM obs GROUP BY ALL
)
SELECT s.*, m.main_condition
FROM stats s LEFT JOIN modes m ON s.lat = m.lat AND s.lon = m.lon AND s.day = m.day
