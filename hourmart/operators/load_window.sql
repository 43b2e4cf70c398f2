-- Next load window for the clock 2025-01-01 00:30 from settings and the staged high-water mark.
WITH s AS (
    SELECT parameter_name, trim(parameter_value) AS v FROM configuration_parameters WHERE active = 'Yes'
    QUALIFY row_number() OVER (PARTITION BY parameter_name ORDER BY id DESC) = 1
),
p AS (
    SELECT
        (SELECT CAST(v AS INTEGER) FROM s WHERE parameter_name = 'default_time_interval_hours') AS lookback,
        (SELECT date_trunc('hour', strptime(v, '%Y-%m-%d %H:%M:%S')) FROM s WHERE parameter_name = 'start_datetime_UTC') AS xs,
        (SELECT date_trunc('hour', strptime(v, '%Y-%m-%d %H:%M:%S')) FROM s WHERE parameter_name = 'end_datetime_UTC') AS xe,
        (SELECT max(validdate) FROM weather_raw) AS wm,
        TIMESTAMP '2025-01-01 00:00:00' AS now
),
w AS (
    SELECT *,
        CASE WHEN xs IS NOT NULL AND xe IS NOT NULL THEN xs ELSE coalesce(wm + INTERVAL 1 HOUR, now - to_hours(lookback)) END AS ws,
        CASE WHEN xs IS NOT NULL AND xe IS NOT NULL THEN xe ELSE now END AS we
    FROM p
),
d AS (
    SELECT *, CASE
        WHEN xs IS NOT NULL AND xe IS NOT NULL AND xs > xe THEN 'invalid'
        WHEN xs IS NOT NULL AND xe IS NOT NULL AND xe > now THEN 'future'
        WHEN ws IS NULL THEN 'invalid'
        WHEN ws >= now THEN 'up_to_date' ELSE 'load' END AS status
    FROM w
)
SELECT status, CASE WHEN status = 'load' THEN ws END AS window_start, CASE WHEN status = 'load' THEN we END AS window_end,
    CASE WHEN status = 'load' THEN CAST(epoch(we - ws) / 3600 + 1 AS INTEGER) ELSE 0 END AS points
FROM d
