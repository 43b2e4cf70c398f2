-- Trailing 24-hour rain total at every observation.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
)
SELECT lat, lon, validdate,
    sum(CASE WHEN precip_1h__mm <> -999 THEN precip_1h__mm END) OVER w AS precip_24h,
    CAST(count(CASE WHEN precip_1h__mm <> -999 THEN precip_1h__mm END) OVER w AS INTEGER) AS hours_present
FROM obs
WINDOW w AS (PARTITION BY lat, lon ORDER BY validdate RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
