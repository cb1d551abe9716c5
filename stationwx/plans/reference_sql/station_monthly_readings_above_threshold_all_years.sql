SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, count(*) AS n_readings
FROM temperature_readings WHERE value > 10.0
GROUP BY 1, 2, 3
