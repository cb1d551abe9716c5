WITH r AS (
  SELECT 'temperature' AS kind, station, obs_date FROM temperature_readings
  UNION ALL
  SELECT 'precipitation' AS kind, station, obs_date FROM precipitation_readings
)
SELECT kind, station, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM r WHERE station NOT IN (SELECT station FROM stations)
GROUP BY kind, station
