-- Latest staged hour.
SELECT max(validdate) AS high_water_mark FROM weather_raw
