-- The five hottest coordinate pairs of each day.
WITH obs AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1
),
peaks AS (
    SELECT lat, lon, CAST(validdate AS DATE) AS day, max(CASE WHEN t_2m__c <> -999 THEN t_2m__c END) AS max_temp FROM obs GROUP BY ALL HAVING max_temp IS NOT NULL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY max_temp DESC, lat, lon) AS INTEGER) AS rank FROM peaks)
SELECT day, rank, lat, lon, max_temp FROM ranked WHERE rank <= 5
