WITH h AS (
  SELECT t.station, t.obs_date, CAST(split_part(t.obs_time, ':', 1) AS INT) AS oh, t.value, s.lat, s.lon
  FROM temperature_readings t JOIN stations s ON s.station = t.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL AND t.obs_date < DATE '2013-07-24'
), hours AS (SELECT CAST(unnest(range(4, 25, 2)) AS INT) AS hour),
w AS (SELECT hour, value, exp(-pow((2 * 6367.0 * asin(sqrt(least(pow(sin((radians(lat) - radians(58.4274)) / 2), 2) + cos(radians(58.4274)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(14.826)) / 2), 2), 1.0)))) / 150.0, 2)) * exp(-pow(abs(DATE '2013-07-24' - obs_date) / 10.0, 2)) * exp(-pow(abs(hour - oh) * 3600 / 14400.0, 2)) AS wt FROM h CROSS JOIN hours),
f AS (SELECT hour, CASE WHEN sum(wt) = 0 THEN NULL ELSE sum(wt * value) / sum(wt) END AS temp FROM w GROUP BY hour)
SELECT '2013-07-24 ' || lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS label, 58.4274 AS lat, 14.826 AS lon,
       round(temp, 2) + 0.0 AS temp
FROM f
