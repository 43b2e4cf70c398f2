-- Per active location a window from its own mark, clock 2024-12-20 00:00.
WITH marks AS (
    SELECT l.id, (SELECT max(validdate) FROM provider_rows p WHERE p.lat = l.latitude AND p.lon = l.longitude
        AND p.received_at <= TIMESTAMP '2024-12-20 00:00:00') AS mark
    FROM location_parameters l WHERE l.active = 'Yes'
),
w AS (
    SELECT id, coalesce(mark + INTERVAL 1 HOUR, TIMESTAMP '2024-12-20 00:00:00' - to_hours((SELECT CAST(trim(parameter_value) AS INTEGER) FROM configuration_parameters
        WHERE active = 'Yes' AND parameter_name = 'default_time_interval_hours' ORDER BY id DESC LIMIT 1))) AS ws,
        TIMESTAMP '2024-12-20 00:00:00' AS we FROM marks
)
SELECT id, CASE WHEN ws >= we THEN 'up_to_date' ELSE 'load' END AS status,
    CASE WHEN ws < we THEN ws END AS window_start, CASE WHEN ws < we THEN we END AS window_end,
    CASE WHEN ws < we THEN CAST(epoch(we - ws) / 3600 + 1 AS INTEGER) ELSE 0 END AS points
FROM w
