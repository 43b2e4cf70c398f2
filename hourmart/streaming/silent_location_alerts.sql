-- Silences of active locations that lasted longer than three hours while anything still arrived.
WITH pairs AS (
    SELECT DISTINCT latitude AS lat, longitude AS lon FROM location_parameters
    WHERE active = 'Yes' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
span AS (SELECT min(received_at) AS s, max(received_at) AS e FROM provider_rows),
moments AS (
    SELECT lat, lon, received_at, max(validdate) AS hour FROM provider_rows JOIN pairs USING (lat, lon) GROUP BY ALL
),
reports AS (
    SELECT lat, lon, received_at FROM moments
    WINDOW w AS (PARTITION BY lat, lon ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY max(hour) OVER w IS NULL OR hour > max(hour) OVER w
),
starts AS (SELECT lat, lon, s AS silent_since, 0 AS new FROM pairs, span UNION ALL SELECT *, 1 FROM reports),
silences AS (
    SELECT lat, lon, silent_since, silent_since + INTERVAL 3 HOUR AS alert_at,
        lead(silent_since) OVER (PARTITION BY lat, lon ORDER BY new, silent_since) AS resumed_at FROM starts
)
SELECT silences.* FROM silences, span WHERE (resumed_at IS NULL OR resumed_at > alert_at) AND e > alert_at
