WITH d AS (
  SELECT station, obs_date, min(value) AS lo, max(value) AS hi,
         CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS s2
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, obs_date
), m AS (
  SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, min(lo) AS lo, max(hi) AS hi,
         CAST(sum(s2) AS DOUBLE) / (2 * count(*)) AS mean_temp, count(*) AS n_days
  FROM d GROUP BY 1, 2, 3
), t AS (
  SELECT station, year, min(lo) AS min_temp, max(hi) AS max_temp, avg(mean_temp) AS mean_temp,
         sum(n_days) AS n_temp_days
  FROM m GROUP BY 1, 2
), p AS (
  SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(sum(CAST(value AS DECIMAL(18,1))) AS DOUBLE) AS total_precip,
         count(DISTINCT obs_date) AS n_precip_days
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(t.station, p.station) AS station, coalesce(t.year, p.year) AS year, t.min_temp, t.max_temp,
       t.mean_temp, CAST(coalesce(t.n_temp_days, 0) AS BIGINT) AS n_temp_days, p.total_precip,
       coalesce(p.n_precip_days, 0) AS n_precip_days
FROM t FULL OUTER JOIN p ON t.station = p.station AND t.year = p.year
