WITH d AS (
  SELECT station, obs_date, CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS s2
  FROM temperature_readings
  WHERE value IS NOT NULL AND obs_date >= DATE '1950-01-01' AND obs_date < DATE '1981-01-01' AND station IN (SELECT DISTINCT station FROM region_stations WHERE county = 'Östmark')
  GROUP BY station, obs_date
), sm AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, CAST(sum(s2) AS DOUBLE) / (2 * count(*)) AS mean_temp
  FROM d GROUP BY 1, 2, 3
), rm AS (
  SELECT year, month, avg(mean_temp) AS mean_temp FROM sm GROUP BY 1, 2
)
SELECT month, avg(mean_temp) AS baseline_temp FROM rm GROUP BY month
