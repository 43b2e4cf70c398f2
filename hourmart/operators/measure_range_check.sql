-- Staged readings that are -999 markers or outside their plausible bounds.
WITH r AS (SELECT DISTINCT * FROM weather_raw),
long AS (
    SELECT lat, lon, validdate, load_timestamp, 't_2m' AS column_name, t_2m AS value, -90.0 AS lo, 60.0 AS hi FROM r
    UNION ALL SELECT lat, lon, validdate, load_timestamp, 'precip_1h', precip_1h, 0, 500 FROM r
    UNION ALL SELECT lat, lon, validdate, load_timestamp, 'relative_humidity_2m', relative_humidity_2m, 0, 100 FROM r
    UNION ALL SELECT lat, lon, validdate, load_timestamp, 'msl_pressure', msl_pressure, 850, 1090 FROM r
    UNION ALL SELECT lat, lon, validdate, load_timestamp, 'dew_point_2m', dew_point_2m, -90, 60 FROM r
    UNION ALL SELECT lat, lon, validdate, load_timestamp, 'wind_speed_2m', wind_speed_2m, 0, 500 FROM r
    UNION ALL SELECT lat, lon, validdate, load_timestamp, 'total_cloud_cover', total_cloud_cover, 0, 100 FROM r
)
SELECT lat, lon, validdate, load_timestamp, column_name, value,
    CASE WHEN value = -999 THEN 'missing_marker' ELSE 'out_of_range' END AS reason
FROM long WHERE value = -999 OR value < lo OR value > hi
