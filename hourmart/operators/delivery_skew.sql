-- The ten coordinate pairs with most landed rows.
WITH per_pair AS (SELECT lat, lon, count(*) AS rows FROM provider_rows GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY rows DESC, lat, lon) AS INTEGER) AS rank FROM per_pair)
SELECT rank, lat, lon, rows, rows / (SELECT count(*) FROM provider_rows) AS share FROM ranked WHERE rank <= 10
