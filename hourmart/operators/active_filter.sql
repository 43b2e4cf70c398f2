-- Configuration rows whose flag is exactly 'Yes'.
SELECT 'configuration_parameters' AS table_name, id FROM configuration_parameters WHERE active = 'Yes'
UNION ALL SELECT 'location_parameters', id FROM location_parameters WHERE active = 'Yes'
UNION ALL SELECT 'data_parameters', id FROM data_parameters WHERE active = 'Yes'
