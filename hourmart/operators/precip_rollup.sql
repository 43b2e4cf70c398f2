-- Rain per country and month with country subtotals and a grand total.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
loc AS (
    SELECT latitude, longitude, country
    FROM location_parameters
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY id DESC) = 1
),
located AS (
    SELECT o.*, l.country FROM obs o JOIN loc l ON o.lat = l.latitude AND o.lon = l.longitude
)
SELECT CASE grouping(country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    country, month, sum(CASE WHEN precip_1h__mm <> -999 THEN precip_1h__mm END) AS total_precip, count(*) AS observations
FROM (SELECT *, CAST(date_trunc('month', validdate) AS DATE) AS month FROM located)
GROUP BY ROLLUP (country, month)
