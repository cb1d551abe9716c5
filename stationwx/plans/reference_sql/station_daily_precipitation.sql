SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,1))) AS DOUBLE) AS daily_precip
FROM precipitation_readings WHERE value IS NOT NULL
GROUP BY station, obs_date
