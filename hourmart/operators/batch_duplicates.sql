-- Staged location-hours occurring more than once.
SELECT lat, lon, validdate, count(*) AS rows, count(DISTINCT load_timestamp) AS loads,
    count(DISTINCT (t_2m, precip_1h, relative_humidity_2m, msl_pressure, dew_point_2m, wind_speed_2m, total_cloud_cover,
        weather_symbol_1h, t_2m_unit, precip_1h_unit, relative_humidity_2m_unit, msl_pressure_unit, dew_point_2m_unit,
        wind_speed_2m_unit, total_cloud_cover_unit, load_timestamp)) AS versions,
    max(load_timestamp) AS newest_load
FROM weather_raw GROUP BY lat, lon, validdate HAVING count(*) > 1
