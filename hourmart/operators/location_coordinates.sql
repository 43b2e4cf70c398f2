-- Active locations exactly as stored.
SELECT id, city, country, latitude, longitude FROM location_parameters WHERE active = 'Yes'
