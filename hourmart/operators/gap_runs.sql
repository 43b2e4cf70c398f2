-- Contiguous missing-hour runs inside each coordinate pair's observed stretch.
WITH h AS (SELECT DISTINCT lat, lon, validdate FROM provider_rows),
g AS (SELECT lat, lon, validdate, lag(validdate) OVER (PARTITION BY lat, lon ORDER BY validdate) AS prev FROM h)
SELECT lat, lon, prev + INTERVAL 1 HOUR AS gap_start, validdate - INTERVAL 1 HOUR AS gap_end,
    CAST(epoch(validdate - prev) / 3600 - 1 AS INTEGER) AS hours
FROM g WHERE validdate - prev > INTERVAL 1 HOUR
