-- Condition descriptions keyed on the hashed code.
SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS weather_condition_id, condition_description, time_of_day FROM weather_conditions
