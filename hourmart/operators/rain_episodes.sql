-- Rain episodes per location allowing one-hour breaks.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
wet AS (SELECT lat, lon, validdate, precip_1h__mm AS p FROM obs WHERE precip_1h__mm > 0 AND precip_1h__mm <> -999),
flag AS (SELECT *, CASE WHEN validdate - lag(validdate) OVER w <= INTERVAL 2 HOUR THEN 0 ELSE 1 END AS new_ep FROM wet WINDOW w AS (PARTITION BY lat, lon ORDER BY validdate)),
ep AS (SELECT *, sum(new_ep) OVER (PARTITION BY lat, lon ORDER BY validdate ROWS UNBOUNDED PRECEDING) AS e FROM flag)
SELECT lat, lon, min(validdate) AS episode_start, max(validdate) AS episode_end, CAST(count(*) AS INTEGER) AS wet_hours, sum(p) AS total_precip
FROM ep GROUP BY lat, lon, e
