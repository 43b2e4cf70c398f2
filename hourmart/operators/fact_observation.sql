-- The fact table built from the newest staged row per location-hour.
WITH h AS (
    SELECT * FROM weather_raw
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY load_timestamp DESC) = 1
),
f AS (
SELECT
    md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS weather_data_id,
    md5(coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS date_id,
    md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS location_id,
    md5(coalesce(CAST(weather_symbol_1h AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS weather_condition_id,
    t_2m AS temperature,
    md5(coalesce(CAST(t_2m_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS temperature_unit_id,
    precip_1h AS precipitation,
    md5(coalesce(CAST(precip_1h_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS precipitation_unit_id,
    relative_humidity_2m AS humidity,
    md5(coalesce(CAST(relative_humidity_2m_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS humidity_unit_id,
    msl_pressure AS pressure,
    md5(coalesce(CAST(msl_pressure_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS pressure_unit_id,
    dew_point_2m AS dew_point,
    md5(coalesce(CAST(dew_point_2m_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS dew_point_unit_id,
    wind_speed_2m AS wind_speed,
    md5(coalesce(CAST(wind_speed_2m_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS wind_speed_unit_id,
    total_cloud_cover AS cloud_cover,
    md5(coalesce(CAST(total_cloud_cover_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS cloud_cover_unit_id,
    load_timestamp
FROM h
)
SELECT * FROM f
