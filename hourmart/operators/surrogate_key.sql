-- Row, location and date keys of every staged location-hour.
SELECT lat, lon, validdate,
    md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS weather_data_id,
    md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS location_id,
    md5(coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS date_id
FROM (SELECT DISTINCT lat, lon, validdate FROM weather_raw)
