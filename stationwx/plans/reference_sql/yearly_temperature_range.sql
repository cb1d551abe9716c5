SELECT CAST(year(obs_date) AS INT) AS year, min(value) AS min_temp, max(value) AS max_temp
FROM temperature_readings WHERE value IS NOT NULL AND obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01'
GROUP BY 1
