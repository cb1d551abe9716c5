WITH places AS (
  SELECT station, lat, lon FROM stations
  WHERE NOT (lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) OR isnan(lat) OR isnan(lon)
             OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180)
), pairs AS (
  SELECT * FROM (SELECT a.station, b.station AS neighbour, 2 * 6367.0 * asin(sqrt(least(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2), 1.0))) AS km
                 FROM places a JOIN places b ON a.station <> b.station)
  WHERE km <= 150
), days AS (
  SELECT station, obs_date, (min(CAST(value AS DECIMAL(18,6))) + max(CAST(value AS DECIMAL(18,6)))) / 2 AS midrange
  FROM temperature_readings WHERE value IS NOT NULL AND station IN (SELECT station FROM places) GROUP BY 1, 2
), around AS (
  SELECT p.station, d.obs_date, count(*) AS n_neighbours, sum(exp(-pow(km / 150, 2)) * midrange) / sum(exp(-pow(km / 150, 2))) AS neighbour
  FROM pairs p JOIN days d ON d.station = p.neighbour GROUP BY 1, 2
)
SELECT d.station, d.obs_date, CAST(d.midrange AS DOUBLE) AS midrange, a.n_neighbours, a.neighbour AS neighbour_temp
FROM days d JOIN around a ON a.station = d.station AND a.obs_date = d.obs_date
