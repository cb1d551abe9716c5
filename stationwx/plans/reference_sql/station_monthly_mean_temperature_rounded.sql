WITH d AS (
  SELECT station, obs_date, CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS s2
  FROM temperature_readings WHERE value IS NOT NULL AND obs_date >= DATE '1960-01-01' AND obs_date < DATE '2015-01-01'
  GROUP BY station, obs_date
), m AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, sum(s2) AS s, count(*) AS n FROM d GROUP BY 1, 2, 3
)
SELECT year, month, station,
       sign(s) * ((CAST(abs(s) * 10 AS BIGINT) + n) // (2 * n)) / 10.0 + 0.0 AS mean_temp
FROM m
