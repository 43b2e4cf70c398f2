-- Landed provider rows in staging shape, repeats kept.
SELECT lat, lon, validdate, t_2m__c AS t_2m, precip_1h__mm AS precip_1h, relative_humidity_2m__p AS relative_humidity_2m,
    msl_pressure__hpa AS msl_pressure, dew_point_2m__c AS dew_point_2m, wind_speed_2m__kmh AS wind_speed_2m,
    total_cloud_cover__p AS total_cloud_cover, CAST(weather_symbol_1h__idx AS BIGINT) AS weather_symbol_1h,
    'C' AS t_2m_unit, 'mm' AS precip_1h_unit, 'p' AS relative_humidity_2m_unit, 'hPa' AS msl_pressure_unit,
    'C' AS dew_point_2m_unit, 'kmh' AS wind_speed_2m_unit, 'p' AS total_cloud_cover_unit
FROM provider_rows
