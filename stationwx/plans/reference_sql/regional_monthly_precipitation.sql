WITH t AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, sum(CAST(value AS DECIMAL(18,1))) AS total
  FROM precipitation_readings
  WHERE value IS NOT NULL AND obs_date >= DATE '1993-01-01' AND obs_date < DATE '2017-01-01' AND station IN (SELECT DISTINCT station FROM region_stations WHERE county = 'Östmark')
  GROUP BY 1, 2, 3
)
SELECT year, month, CAST(sum(total) AS DOUBLE) / count(*) AS mean_precip FROM t GROUP BY 1, 2
