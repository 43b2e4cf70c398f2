-- Newest delivery of each location-hour with the version of the place that held then, or else the nearest in time.
WITH edits AS (
    SELECT location_id AS id, city, country, latitude, longitude, edited_at AS valid_to, edit_id FROM location_edits
    UNION ALL SELECT id, city, country, latitude, longitude, NULL, NULL FROM location_parameters
),
versions AS (
    SELECT *, row_number() OVER w AS version, lag(valid_to) OVER w AS valid_from
    FROM edits WINDOW w AS (PARTITION BY id ORDER BY valid_to NULLS LAST, edit_id NULLS LAST)
),
keys AS (SELECT DISTINCT lat, lon, validdate FROM provider_rows)
SELECT k.lat, k.lon, k.validdate, v.id, v.city, v.country, v.valid_from, v.valid_to
FROM keys k LEFT JOIN versions v ON v.latitude = k.lat AND v.longitude = k.lon
QUALIFY row_number() OVER (PARTITION BY k.lat, k.lon, k.validdate ORDER BY
    CASE WHEN k.validdate < v.valid_from THEN epoch_us(v.valid_from) - epoch_us(k.validdate)
         WHEN k.validdate >= v.valid_to THEN epoch_us(k.validdate) - epoch_us(v.valid_to) ELSE -1 END,
    v.id DESC, v.version DESC) = 1
