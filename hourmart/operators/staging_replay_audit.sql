-- Staged values and units that differ between successive loads of a location-hour.
WITH r AS (SELECT DISTINCT * FROM weather_raw),
long AS (
    SELECT lat, lon, validdate, load_timestamp, 't_2m' AS column_name, t_2m AS value, t_2m_unit AS unit FROM r UNION ALL SELECT lat, lon, validdate, load_timestamp, 'precip_1h' AS column_name, precip_1h AS value, precip_1h_unit AS unit FROM r UNION ALL SELECT lat, lon, validdate, load_timestamp, 'relative_humidity_2m' AS column_name, relative_humidity_2m AS value, relative_humidity_2m_unit AS unit FROM r UNION ALL SELECT lat, lon, validdate, load_timestamp, 'msl_pressure' AS column_name, msl_pressure AS value, msl_pressure_unit AS unit FROM r UNION ALL SELECT lat, lon, validdate, load_timestamp, 'dew_point_2m' AS column_name, dew_point_2m AS value, dew_point_2m_unit AS unit FROM r UNION ALL SELECT lat, lon, validdate, load_timestamp, 'wind_speed_2m' AS column_name, wind_speed_2m AS value, wind_speed_2m_unit AS unit FROM r UNION ALL SELECT lat, lon, validdate, load_timestamp, 'total_cloud_cover' AS column_name, total_cloud_cover AS value, total_cloud_cover_unit AS unit FROM r
    UNION ALL SELECT lat, lon, validdate, load_timestamp, 'weather_symbol_1h', CAST(weather_symbol_1h AS DOUBLE), NULL FROM r
),
both_loads AS (
    SELECT lat, lon, validdate, column_name, lag(load_timestamp) OVER w AS old_load, load_timestamp AS new_load,
        lag(value) OVER w AS old_value, value AS new_value, lag(unit) OVER w AS old_unit, unit AS new_unit
    FROM long WINDOW w AS (PARTITION BY lat, lon, validdate, column_name ORDER BY load_timestamp)
)
SELECT * FROM both_loads WHERE old_load IS NOT NULL AND (old_value IS DISTINCT FROM new_value OR old_unit IS DISTINCT FROM new_unit)
