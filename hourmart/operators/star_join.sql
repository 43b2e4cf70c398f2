-- Every fact row with its foreign keys resolved against the dimensions.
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
),
loc AS (
    SELECT md5(coalesce(CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS location_id, city, country FROM location_parameters
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY id DESC) = 1
),
u AS (SELECT md5(coalesce(CAST(dataitem_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS unit_id, min(unit_name) AS d FROM data_parameters GROUP BY 1),
c AS (SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS weather_condition_id, condition_description, time_of_day FROM weather_conditions)
SELECT f.weather_data_id, h.validdate AS date, loc.city, loc.country, c.condition_description, c.time_of_day, f.temperature, u0.d AS temperature_unit_description, f.precipitation, u1.d AS precipitation_unit_description, f.humidity, u2.d AS humidity_unit_description, f.pressure, u3.d AS pressure_unit_description, f.dew_point, u4.d AS dew_point_unit_description, f.wind_speed, u5.d AS wind_speed_unit_description, f.cloud_cover, u6.d AS cloud_cover_unit_description
FROM f
JOIN (SELECT DISTINCT md5(coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS date_id, validdate FROM weather_raw) h ON h.date_id = f.date_id
LEFT JOIN loc ON loc.location_id = f.location_id
LEFT JOIN c ON c.weather_condition_id = f.weather_condition_id
LEFT JOIN u u0 ON u0.unit_id = f.temperature_unit_id
LEFT JOIN u u1 ON u1.unit_id = f.precipitation_unit_id
LEFT JOIN u u2 ON u2.unit_id = f.humidity_unit_id
LEFT JOIN u u3 ON u3.unit_id = f.pressure_unit_id
LEFT JOIN u u4 ON u4.unit_id = f.dew_point_unit_id
LEFT JOIN u u5 ON u5.unit_id = f.wind_speed_unit_id
LEFT JOIN u u6 ON u6.unit_id = f.cloud_cover_unit_id
