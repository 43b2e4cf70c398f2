-- Latest hour, latest delivery and rows per delivered coordinate pair.
SELECT lat, lon, max(validdate) AS latest_hour, max(received_at) AS last_received, count(*) AS rows
FROM provider_rows GROUP BY lat, lon
