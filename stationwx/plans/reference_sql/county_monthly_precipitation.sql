WITH t AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, sum(CAST(value AS DECIMAL(18,1))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL AND obs_date >= DATE '1993-01-01' AND obs_date < DATE '2017-01-01'
  GROUP BY 1, 2, 3
), m AS (SELECT DISTINCT county, station FROM region_stations)
SELECT m.county, t.year, t.month, CAST(sum(t.total) AS DOUBLE) / count(*) AS mean_precip, count(*) AS n_stations
FROM t JOIN m ON t.station = m.station GROUP BY 1, 2, 3
