-- Every configured location keyed on its coordinates.
SELECT md5(coalesce(CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS location_id, latitude, longitude, city, country
FROM location_parameters
