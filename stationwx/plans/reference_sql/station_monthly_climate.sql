WITH d AS (
  SELECT station, obs_date, CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS s2
  FROM temperature_readings WHERE value IS NOT NULL
  GROUP BY station, obs_date
), t AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, CAST(sum(s2) AS DOUBLE) / (2 * count(*)) AS mean_temp,
         count(*) AS n_temp_days
  FROM d GROUP BY 1, 2, 3
), p AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, CAST(sum(CAST(value AS DECIMAL(18,1))) AS DOUBLE) AS monthly_precip,
         count(DISTINCT obs_date) AS n_precip_days
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT coalesce(t.year, p.year) AS year, coalesce(t.month, p.month) AS month,
       coalesce(t.station, p.station) AS station, t.mean_temp, coalesce(t.n_temp_days, 0) AS n_temp_days,
       p.monthly_precip, coalesce(p.n_precip_days, 0) AS n_precip_days
FROM t FULL OUTER JOIN p ON t.year = p.year AND t.month = p.month AND t.station = p.station
