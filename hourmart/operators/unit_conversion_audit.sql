-- Staged readings whose unit is not the configured one, converted where both units are of one kind.
WITH units(unit, kind, zero, scale) AS (VALUES
    ('C', 't', 0, 1.0::DOUBLE), ('F', 't', 32, 5.0::DOUBLE / 9), ('K', 't', 273.15, 1), ('mm', 'l', 0, 1), ('cm', 'l', 0, 10), ('in', 'l', 0, 25.4),
    ('hPa', 'p', 0, 100), ('Pa', 'p', 0, 1), ('kmh', 's', 0, 1), ('ms', 's', 0, 3.6), ('kn', 's', 0, 1.852), ('mph', 's', 0, 1.609344)),
long AS (
    SELECT lat, lon, validdate, load_timestamp, 't_2m' AS column_name, t_2m AS value, t_2m_unit AS unit FROM weather_raw UNION ALL SELECT lat, lon, validdate, load_timestamp, 'precip_1h' AS column_name, precip_1h AS value, precip_1h_unit AS unit FROM weather_raw UNION ALL SELECT lat, lon, validdate, load_timestamp, 'relative_humidity_2m' AS column_name, relative_humidity_2m AS value, relative_humidity_2m_unit AS unit FROM weather_raw UNION ALL SELECT lat, lon, validdate, load_timestamp, 'msl_pressure' AS column_name, msl_pressure AS value, msl_pressure_unit AS unit FROM weather_raw UNION ALL SELECT lat, lon, validdate, load_timestamp, 'dew_point_2m' AS column_name, dew_point_2m AS value, dew_point_2m_unit AS unit FROM weather_raw UNION ALL SELECT lat, lon, validdate, load_timestamp, 'wind_speed_2m' AS column_name, wind_speed_2m AS value, wind_speed_2m_unit AS unit FROM weather_raw UNION ALL SELECT lat, lon, validdate, load_timestamp, 'total_cloud_cover' AS column_name, total_cloud_cover AS value, total_cloud_cover_unit AS unit FROM weather_raw
),
configured AS (
    SELECT lower(dataitem_name || coalesce('_' || dataitem_frequency, '')) AS column_name, arg_max(dataitem_unit, id) AS configured_unit
    FROM data_parameters WHERE active = 'Yes' GROUP BY 1
)
SELECT DISTINCT l.*, c.configured_unit, (l.value - a.zero) * a.scale / b.scale + b.zero AS converted_value,
    CASE WHEN a.unit IS NULL OR b.unit IS NULL THEN 'not_convertible' ELSE 'converted' END AS status
FROM long l JOIN configured c USING (column_name)
LEFT JOIN units b ON b.unit = c.configured_unit
LEFT JOIN units a ON a.unit = l.unit AND a.kind = b.kind
WHERE l.value IS NOT NULL AND l.value <> -999 AND l.unit IS DISTINCT FROM c.configured_unit
