-- Every distinct landed row once.
SELECT DISTINCT * FROM provider_rows
