-- Daily temperature and rainfall per country, over the newest delivery of
-- every location-hour, with the configured location of highest id at the
-- same coordinates.  Plain SQL statement of what daily_summary returns.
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
)
SELECT
    l.country,
    CAST(o.validdate AS DATE) AS day,
    count(*) AS observations,
    min(CASE WHEN o.t_2m__c <> -999 THEN o.t_2m__c END) AS min_temp,
    max(CASE WHEN o.t_2m__c <> -999 THEN o.t_2m__c END) AS max_temp,
    avg(CASE WHEN o.t_2m__c <> -999 THEN o.t_2m__c END) AS avg_temp,
    sum(CASE WHEN o.precip_1h__mm <> -999 THEN o.precip_1h__mm END) AS total_precip
FROM obs o
JOIN loc l ON o.lat = l.latitude AND o.lon = l.longitude
GROUP BY l.country, CAST(o.validdate AS DATE)
