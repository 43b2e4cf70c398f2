-- Successive distinct states of each location-hour with the time they were current.
WITH d AS (SELECT DISTINCT * FROM provider_rows),
o AS (
    SELECT * FROM d
    WINDOW w AS (PARTITION BY lat, lon, validdate ORDER BY received_at)
    QUALIFY row_number() OVER w = 1
        OR (t_2m__c, precip_1h__mm, relative_humidity_2m__p, msl_pressure__hpa, dew_point_2m__c, wind_speed_2m__kmh, total_cloud_cover__p, weather_symbol_1h__idx, wind_gust_10m__kmh) IS DISTINCT FROM (lag(t_2m__c) OVER w, lag(precip_1h__mm) OVER w, lag(relative_humidity_2m__p) OVER w, lag(msl_pressure__hpa) OVER w, lag(dew_point_2m__c) OVER w, lag(wind_speed_2m__kmh) OVER w, lag(total_cloud_cover__p) OVER w, lag(weather_symbol_1h__idx) OVER w, lag(wind_gust_10m__kmh) OVER w)
)
SELECT lat, lon, validdate, CAST(row_number() OVER w AS INT) AS version, received_at AS known_from, lead(received_at) OVER w AS known_to,
    t_2m__c, precip_1h__mm, relative_humidity_2m__p, msl_pressure__hpa, dew_point_2m__c, wind_speed_2m__kmh, total_cloud_cover__p, weather_symbol_1h__idx, wind_gust_10m__kmh
FROM o WINDOW w AS (PARTITION BY lat, lon, validdate ORDER BY received_at)
