-- NULL counts of every history column.
WITH h AS (
    SELECT * FROM weather_raw
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY load_timestamp DESC) = 1
),
hist AS (
    SELECT lat AS latitude, lon AS longitude, * FROM h
)
SELECT 'weather_data_id' AS column_name, CAST(0 AS BIGINT) AS null_rows
UNION ALL SELECT 'latitude', count(*) - count(lat) FROM h
UNION ALL SELECT 'longitude', count(*) - count(lon) FROM h
UNION ALL SELECT 'validdate', count(*) - count(validdate) FROM h
UNION ALL SELECT 'weather_condition_id', count(*) - count(weather_symbol_1h) FROM h
UNION ALL SELECT 'temperature', count(*) - count(t_2m) FROM h
UNION ALL SELECT 'temperature_unit', count(*) - count(t_2m_unit) FROM h
UNION ALL SELECT 'precipitation', count(*) - count(precip_1h) FROM h
UNION ALL SELECT 'precipitation_unit', count(*) - count(precip_1h_unit) FROM h
UNION ALL SELECT 'humidity', count(*) - count(relative_humidity_2m) FROM h
UNION ALL SELECT 'humidity_unit', count(*) - count(relative_humidity_2m_unit) FROM h
UNION ALL SELECT 'pressure', count(*) - count(msl_pressure) FROM h
UNION ALL SELECT 'pressure_unit', count(*) - count(msl_pressure_unit) FROM h
UNION ALL SELECT 'dew_point', count(*) - count(dew_point_2m) FROM h
UNION ALL SELECT 'dew_point_unit', count(*) - count(dew_point_2m_unit) FROM h
UNION ALL SELECT 'wind_speed', count(*) - count(wind_speed_2m) FROM h
UNION ALL SELECT 'wind_speed_unit', count(*) - count(wind_speed_2m_unit) FROM h
UNION ALL SELECT 'cloud_cover', count(*) - count(total_cloud_cover) FROM h
UNION ALL SELECT 'cloud_cover_unit', count(*) - count(total_cloud_cover_unit) FROM h
UNION ALL SELECT 'load_timestamp', count(*) - count(load_timestamp) FROM h
