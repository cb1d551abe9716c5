WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time, loaded_at ORDER BY value DESC NULLS LAST, quality ASC NULLS LAST) AS rn
  FROM temperature_readings
)
SELECT station, obs_date, obs_time, value, quality, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY station, obs_date, obs_time ORDER BY loaded_at) AS valid_to
FROM ranked WHERE rn = 1
