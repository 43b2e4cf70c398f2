-- Delivery delay profile per observed day, copies included.
WITH d AS (
    SELECT CAST(validdate AS DATE) AS day, epoch_us(received_at - validdate) / 3600000000.0 AS delay FROM provider_rows
)
SELECT day, count(*) AS rows, count(CASE WHEN delay > 24 THEN 1 END) AS late_rows,
    count(CASE WHEN delay > 24 THEN 1 END) / count(*) AS late_share, max(delay) AS max_delay_hours
FROM d GROUP BY day
