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
), normals AS (SELECT station, month(obs_date) AS month, avg(midrange) AS normal FROM days GROUP BY 1, 2),
anomalies AS (
  SELECT d.station, d.obs_date, d.midrange, d.midrange - n.normal AS anomaly
  FROM days d JOIN normals n ON n.station = d.station AND n.month = month(d.obs_date)
), around AS (
  SELECT p.station, d.obs_date, count(*) AS n_neighbours, sum(exp(-pow(km / 150, 2)) * anomaly) / sum(exp(-pow(km / 150, 2))) AS neighbour
  FROM pairs p JOIN anomalies d ON d.station = p.neighbour GROUP BY 1, 2
),
slopes AS (
  SELECT a.station, CASE WHEN count(*) >= 30 AND sum(b.neighbour * b.neighbour) > 0
                         THEN sum(a.anomaly * b.neighbour) / sum(b.neighbour * b.neighbour) ELSE 0 END AS slope
  FROM anomalies a JOIN around b ON a.station = b.station AND a.obs_date = b.obs_date GROUP BY 1
), calendar AS (
  SELECT station, CAST(unnest(generate_series(CAST(min(obs_date) AS TIMESTAMP), CAST(max(obs_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS obs_date
  FROM days GROUP BY station
)
SELECT c.station, c.obs_date,
       CAST(CASE WHEN d.midrange IS NOT NULL THEN d.midrange WHEN b.neighbour IS NOT NULL THEN n.normal + coalesce(s.slope, 0) * b.neighbour
                 ELSE n.normal END AS DOUBLE) AS temp,
       CASE WHEN d.midrange IS NOT NULL THEN 'observed' WHEN n.normal IS NULL THEN 'none'
            WHEN b.neighbour IS NOT NULL THEN 'neighbours' ELSE 'normal' END AS source
FROM calendar c LEFT JOIN days d ON d.station = c.station AND d.obs_date = c.obs_date
LEFT JOIN normals n ON n.station = c.station AND n.month = month(c.obs_date)
LEFT JOIN around b ON b.station = c.station AND b.obs_date = c.obs_date
LEFT JOIN slopes s ON s.station = c.station
