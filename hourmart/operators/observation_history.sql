-- Newest staged row per location-hour under business names.
WITH s AS (
    SELECT * FROM weather_raw
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY load_timestamp DESC) = 1
)
SELECT md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS weather_data_id,
    lat AS latitude, lon AS longitude, validdate, weather_symbol_1h AS weather_condition_id,
    t_2m AS temperature, t_2m_unit AS temperature_unit, precip_1h AS precipitation, precip_1h_unit AS precipitation_unit,
    relative_humidity_2m AS humidity, relative_humidity_2m_unit AS humidity_unit, msl_pressure AS pressure,
    msl_pressure_unit AS pressure_unit, dew_point_2m AS dew_point, dew_point_2m_unit AS dew_point_unit,
    wind_speed_2m AS wind_speed, wind_speed_2m_unit AS wind_speed_unit, total_cloud_cover AS cloud_cover,
    total_cloud_cover_unit AS cloud_cover_unit, load_timestamp
FROM s
