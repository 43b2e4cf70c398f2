-- Active settings as one typed row, highest id per name, values trimmed.
WITH w AS (
    SELECT parameter_name, trim(parameter_value) AS v FROM configuration_parameters WHERE active = 'Yes'
    QUALIFY row_number() OVER (PARTITION BY parameter_name ORDER BY id DESC) = 1
)
SELECT
    (SELECT CAST(v AS INTEGER) FROM w WHERE parameter_name = 'default_time_interval_hours') AS default_time_interval_hours,
    (SELECT strptime(v, '%Y-%m-%d %H:%M:%S') FROM w WHERE parameter_name = 'start_datetime_UTC') AS start_datetime_utc,
    (SELECT strptime(v, '%Y-%m-%d %H:%M:%S') FROM w WHERE parameter_name = 'end_datetime_UTC') AS end_datetime_utc
