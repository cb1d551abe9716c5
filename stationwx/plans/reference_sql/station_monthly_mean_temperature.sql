WITH d AS (
  SELECT station, obs_date, CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS s2
  FROM temperature_readings WHERE value IS NOT NULL AND obs_date >= DATE '1960-01-01' AND obs_date < DATE '2015-01-01'
  GROUP BY station, obs_date
)
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, CAST(sum(s2) AS DOUBLE) / (2 * count(*)) AS mean_temp
FROM d GROUP BY 1, 2, 3
