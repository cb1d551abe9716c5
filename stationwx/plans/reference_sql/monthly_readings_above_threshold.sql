SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, count(*) AS n_readings
FROM temperature_readings WHERE value > 10.0 AND obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01'
GROUP BY 1, 2
