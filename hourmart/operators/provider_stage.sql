-- The staged batch of the load task on an empty store, clock 2024-12-31 12:30.
WITH w AS (
    SELECT TIMESTAMP '2024-12-31 12:00:00' - to_hours((SELECT CAST(trim(parameter_value) AS INTEGER) FROM configuration_parameters
        WHERE active = 'Yes' AND parameter_name = 'default_time_interval_hours' ORDER BY id DESC LIMIT 1)) AS ws, TIMESTAMP '2024-12-31 12:00:00' AS we
),
coords AS (SELECT DISTINCT latitude, longitude FROM location_parameters WHERE active = 'Yes'),
picked AS (
    SELECT p.* FROM provider_rows p, w
    WHERE p.received_at <= TIMESTAMP '2024-12-31 12:30:00' AND p.validdate BETWEEN w.ws AND w.we
      AND EXISTS (SELECT 1 FROM coords c WHERE c.latitude = p.lat AND c.longitude = p.lon)
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
)
SELECT lat, lon, validdate, t_2m__c AS t_2m, precip_1h__mm AS precip_1h, relative_humidity_2m__p AS relative_humidity_2m,
    msl_pressure__hpa AS msl_pressure, dew_point_2m__c AS dew_point_2m, wind_speed_2m__kmh AS wind_speed_2m,
    total_cloud_cover__p AS total_cloud_cover, CAST(weather_symbol_1h__idx AS BIGINT) AS weather_symbol_1h,
    'C' AS t_2m_unit, 'mm' AS precip_1h_unit, 'p' AS relative_humidity_2m_unit, 'hPa' AS msl_pressure_unit,
    'C' AS dew_point_2m_unit, 'kmh' AS wind_speed_2m_unit, 'p' AS total_cloud_cover_unit, TIMESTAMP '2024-12-31 12:30:00' AS load_timestamp FROM picked
