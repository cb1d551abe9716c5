WITH d AS (
  SELECT station,
         2 * 6367.0 * asin(sqrt(least(
           pow(sin((radians(lat) - radians(58.4274)) / 2), 2)
           + cos(radians(58.4274)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(14.826)) / 2), 2),
           1.0))) AS distance_km
  FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL
), h AS (
  SELECT t.station, t.obs_date, CAST(split_part(t.obs_time, ':', 1) AS INT) AS obs_hour, t.value, d.distance_km
  FROM temperature_readings t JOIN d ON t.station = d.station
  WHERE t.value IS NOT NULL AND t.obs_date < DATE '2013-07-24'
), hours AS (SELECT CAST(unnest(range(4, 25, 2)) AS INT) AS hour)
SELECT station, obs_date, obs_hour, value, hour, distance_km,
       CAST(DATE '2013-07-24' - obs_date AS INT) AS day_gap,
       CAST(abs(hour - obs_hour) * 3600 AS INT) AS time_gap_s,
       exp(-pow(distance_km / 150.0, 2)) AS k_distance,
       exp(-pow((DATE '2013-07-24' - obs_date) / 10.0, 2)) AS k_date,
       exp(-pow(abs(hour - obs_hour) * 3600 / 14400.0, 2)) AS k_time
FROM h CROSS JOIN hours
