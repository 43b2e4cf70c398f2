-- Rows left in staging.
SELECT count(*) AS pending_rows, count(*) > 0 AS pending FROM weather_raw
