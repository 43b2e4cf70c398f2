-- History after a first run on an empty store, clock 2024-12-31 12:30.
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
SELECT md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS weather_data_id,
    lat AS latitude, lon AS longitude, validdate, CAST(weather_symbol_1h__idx AS BIGINT) AS weather_condition_id,
    t_2m__c AS temperature, 'C' AS temperature_unit, precip_1h__mm AS precipitation, 'mm' AS precipitation_unit,
    relative_humidity_2m__p AS humidity, 'p' AS humidity_unit, msl_pressure__hpa AS pressure, 'hPa' AS pressure_unit,
    dew_point_2m__c AS dew_point, 'C' AS dew_point_unit, wind_speed_2m__kmh AS wind_speed, 'kmh' AS wind_speed_unit,
    total_cloud_cover__p AS cloud_cover, 'p' AS cloud_cover_unit, TIMESTAMP '2024-12-31 12:30:00' AS load_timestamp FROM picked
