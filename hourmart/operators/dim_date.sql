-- One row per distinct staged hour with its calendar parts.
SELECT md5(coalesce(strftime(validdate, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS date_id, validdate AS date, CAST(year(validdate) AS INTEGER) AS year,
    CAST(month(validdate) AS INTEGER) AS month, CAST(day(validdate) AS INTEGER) AS day, dayname(validdate) AS day_of_week
FROM (SELECT DISTINCT validdate FROM weather_raw)
