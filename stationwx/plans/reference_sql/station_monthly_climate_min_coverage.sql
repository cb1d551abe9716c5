WITH d AS (
  SELECT station, obs_date, CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS s2
  FROM temperature_readings WHERE value IS NOT NULL
  GROUP BY station, obs_date
), t AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, CAST(sum(s2) AS DOUBLE) / (2 * count(*)) AS mean_temp,
         count(*) AS n_temp_days
  FROM d GROUP BY 1, 2, 3
)
SELECT year, month, station, mean_temp, n_temp_days, n_temp_days / day(last_day(make_date(year, month, 1))) AS coverage
FROM t WHERE 5 * n_temp_days >= 4 * day(last_day(make_date(year, month, 1)))
