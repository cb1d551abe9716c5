WITH h AS (
  SELECT t.station, t.obs_date, CAST(split_part(t.obs_time, ':', 1) AS INT) AS oh, t.value, s.lat, s.lon
  FROM temperature_readings t JOIN stations s ON s.station = t.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
), hours AS (SELECT CAST(unnest(range(4, 25, 2)) AS INT) AS hour),
p AS (
  SELECT g.target_id, hours.hour, h.value,
         exp(-pow((2 * 6367.0 * asin(sqrt(least(pow(sin((radians(h.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(h.lat)) * pow(sin((radians(h.lon) - radians(g.lon)) / 2), 2), 1.0)))) / 150.0, 2)) * exp(-pow(abs(g.target_date - obs_date) / 10.0, 2)) * exp(-pow(abs(hour - oh) * 3600 / 14400.0, 2)) AS wt
  FROM forecast_targets g JOIN h ON h.obs_date < g.target_date CROSS JOIN hours
)
SELECT target_id, hour, CASE WHEN sum(wt) = 0 THEN NULL ELSE sum(wt * value) / sum(wt) END AS temp
FROM p GROUP BY target_id, hour
