SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,1))) AS DOUBLE) AS monthly_precip
FROM precipitation_readings WHERE value IS NOT NULL AND obs_date >= DATE '1993-01-01' AND obs_date < DATE '2017-01-01'
GROUP BY 1, 2, 3
