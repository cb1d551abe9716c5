WITH d AS (
  SELECT station, obs_date, sum(CAST(value AS DECIMAL(18,1))) AS total FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT station, CAST(max(total) AS DOUBLE) AS max_daily_precip FROM d GROUP BY station
