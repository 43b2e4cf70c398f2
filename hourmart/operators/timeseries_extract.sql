-- Requested variables of active locations for 2024-12-30 00:00 to 2024-12-31 23:00, as landed by 2025-01-01 00:30.
WITH coords AS (
    SELECT DISTINCT latitude, longitude FROM location_parameters WHERE active = 'Yes'
)
SELECT lat, lon, validdate, t_2m__c, precip_1h__mm, relative_humidity_2m__p, msl_pressure__hpa, dew_point_2m__c,
    wind_speed_2m__kmh, total_cloud_cover__p, weather_symbol_1h__idx
FROM provider_rows p
WHERE received_at <= TIMESTAMP '2025-01-01 00:30:00'
  AND validdate BETWEEN TIMESTAMP '2024-12-30 00:00:00' AND TIMESTAMP '2024-12-31 23:00:00'
  AND EXISTS (SELECT 1 FROM coords c WHERE c.latitude = p.lat AND c.longitude = p.lon)
QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
