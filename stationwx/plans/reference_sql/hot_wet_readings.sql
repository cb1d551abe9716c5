WITH d AS (
  SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,1))) AS DOUBLE) AS daily_precip
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT t.station, t.obs_date, t.value AS temp, d.daily_precip
FROM temperature_readings t JOIN d ON t.station = d.station AND t.obs_date = d.obs_date
WHERE t.value BETWEEN 25.0 AND 30.0 AND d.daily_precip BETWEEN 100.0 AND 200.0
