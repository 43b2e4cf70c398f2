-- Heating and cooling degree days, base 18 C, for days with at least 20 valid hours.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
daily AS (
    SELECT lat, lon, CAST(validdate AS DATE) AS day, CAST(count(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS INTEGER) AS hours, avg(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS mean_temp
    FROM obs GROUP BY ALL
)
SELECT lat, lon, day, hours, mean_temp, greatest(0, 18 - mean_temp) AS heating, greatest(0, mean_temp - 18) AS cooling
FROM daily WHERE hours >= 20
