-- Straight-line temperatures for holes of one to three hours.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
t AS (SELECT lat, lon, validdate, t_2m__c AS v FROM obs WHERE t_2m__c <> -999),
pairs AS (
    SELECT lat, lon, validdate AS t1, v AS v1,
        lead(validdate) OVER w AS t2, lead(v) OVER w AS v2
    FROM t WINDOW w AS (PARTITION BY lat, lon ORDER BY validdate)
),
steps AS (SELECT *, CAST(epoch(t2 - t1) / 3600 AS INTEGER) AS step FROM pairs WHERE t2 IS NOT NULL)
SELECT lat, lon, t1 + to_hours(k) AS validdate, v1 + (v2 - v1) * k / step AS temperature
FROM steps, range(1, step) r(k)
WHERE step BETWEEN 2 AND 4
