-- Staged units per measure column against the configured units.
WITH long AS (
    SELECT 't_2m_unit' AS unit_column, t_2m_unit AS unit FROM weather_raw
    UNION ALL SELECT 'precip_1h_unit', precip_1h_unit FROM weather_raw
    UNION ALL SELECT 'relative_humidity_2m_unit', relative_humidity_2m_unit FROM weather_raw
    UNION ALL SELECT 'msl_pressure_unit', msl_pressure_unit FROM weather_raw
    UNION ALL SELECT 'dew_point_2m_unit', dew_point_2m_unit FROM weather_raw
    UNION ALL SELECT 'wind_speed_2m_unit', wind_speed_2m_unit FROM weather_raw
    UNION ALL SELECT 'total_cloud_cover_unit', total_cloud_cover_unit FROM weather_raw
)
SELECT unit_column, unit, count(*) AS rows,
    coalesce(unit IN (SELECT dataitem_unit FROM data_parameters WHERE dataitem_unit IS NOT NULL), false) AS known
FROM long GROUP BY unit_column, unit
