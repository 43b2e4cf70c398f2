-- Longest run of consecutive dry hours per location, earliest on ties.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
dry AS (SELECT lat, lon, validdate FROM obs WHERE precip_1h__mm = 0),
isl AS (SELECT *, epoch(validdate) / 3600 - row_number() OVER (PARTITION BY lat, lon ORDER BY validdate) AS island FROM dry),
spells AS (SELECT lat, lon, min(validdate) AS spell_start, max(validdate) AS spell_end, CAST(count(*) AS INTEGER) AS hours FROM isl GROUP BY lat, lon, island)
SELECT lat, lon, spell_start, spell_end, hours FROM spells
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY hours DESC, spell_start) = 1
