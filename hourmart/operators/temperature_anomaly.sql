-- Temperature minus the location's mean for the same month and UTC hour.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
t AS (SELECT lat, lon, validdate, t_2m__c AS temperature FROM obs WHERE t_2m__c <> -999)
SELECT lat, lon, validdate, temperature,
    temperature - avg(temperature) OVER (PARTITION BY lat, lon, month(validdate), hour(validdate)) AS anomaly,
    count(*) OVER (PARTITION BY lat, lon, month(validdate), hour(validdate)) AS peers
FROM t
