WITH d AS (
  SELECT station, obs_date, obs_time, value, quality, loaded_at, count(*) AS n
  FROM temperature_readings GROUP BY ALL
)
SELECT station, obs_date, obs_time, sum(n) AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT value) AS n_values, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM d GROUP BY station, obs_date, obs_time
HAVING sum(n) > 1
