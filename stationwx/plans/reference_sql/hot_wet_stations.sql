WITH hot AS (
  SELECT station, max(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL GROUP BY station
), d AS (
  SELECT station, obs_date, sum(CAST(value AS DECIMAL(18,1))) AS total FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
), wet AS (
  SELECT station, CAST(max(total) AS DOUBLE) AS max_daily_precip FROM d GROUP BY station
)
SELECT hot.station, max_temp, max_daily_precip FROM hot JOIN wet ON hot.station = wet.station
WHERE max_temp BETWEEN 25.0 AND 30.0 AND max_daily_precip BETWEEN 100.0 AND 200.0
