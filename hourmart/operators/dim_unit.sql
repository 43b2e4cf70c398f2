-- Distinct unit and description pairs keyed on the unit.
SELECT md5(coalesce(CAST(unit AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS unit_id, unit, unit_description
FROM (SELECT DISTINCT dataitem_unit AS unit, unit_name AS unit_description FROM data_parameters)
