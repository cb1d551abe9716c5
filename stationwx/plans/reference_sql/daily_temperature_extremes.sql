SELECT station, obs_date, min(value) AS min_temp, max(value) AS max_temp,
       CAST(CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS DOUBLE) / 2 AS midrange
FROM temperature_readings WHERE value IS NOT NULL
GROUP BY station, obs_date
