-- Duplicated keys of the location and unit dimensions.
SELECT 'd_location' AS table_name, k AS key_value, count(*) AS occurrences
FROM (SELECT md5(coalesce(CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS k FROM location_parameters) GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'd_unit', k, count(*) FROM (SELECT DISTINCT md5(coalesce(CAST(dataitem_unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS k, dataitem_unit, unit_name FROM data_parameters) GROUP BY k HAVING count(*) > 1
