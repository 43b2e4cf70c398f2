-- Location-hours whose location key no configured location has, with the nearest one by brute force.
WITH known AS (SELECT md5(coalesce(CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS location_id FROM location_parameters),
pairs AS (SELECT DISTINCT lat, lon FROM provider_rows WHERE md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) NOT IN (SELECT location_id FROM known)),
near AS (
    SELECT p.lat, p.lon, l.id,
        2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(l.latitude - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(l.latitude)) * pow(sin(radians(l.longitude - p.lon) / 2), 2))))) AS km
    FROM pairs p LEFT JOIN location_parameters l ON l.latitude IS NOT NULL AND l.longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY km, l.id) = 1
)
SELECT DISTINCT md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS weather_data_id, md5(coalesce(CAST(CAST(lat AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(lon AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS location_id,
    lat AS latitude, lon AS longitude, validdate, id AS nearest_id, km AS distance_km
FROM provider_rows JOIN near USING (lat, lon)
