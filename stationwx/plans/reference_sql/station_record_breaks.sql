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
yearly AS (
  SELECT a.station, year(a.obs_date) AS year, avg(a.anomaly - b.neighbour) AS v
  FROM anomalies a JOIN around b ON a.station = b.station AND a.obs_date = b.obs_date GROUP BY 1, 2
), whole AS (
  SELECT station, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS s FROM yearly GROUP BY 1 HAVING count(*) >= 10 AND stddev_samp(v) > 1e-9
), cuts AS (
  SELECT c.station, c.year, w.n, count(*) FILTER (y.year < c.year) AS k,
         avg((y.v - w.mean) / w.s) FILTER (y.year < c.year) AS a, avg((y.v - w.mean) / w.s) FILTER (y.year >= c.year) AS b,
         avg(y.v) FILTER (y.year >= c.year) - avg(y.v) FILTER (y.year < c.year) AS shift
  FROM yearly c JOIN whole w ON w.station = c.station JOIN yearly y ON y.station = c.station GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, k * a * a + (n - k) * b * b AS t, row_number() OVER (PARTITION BY station ORDER BY round(k * a * a + (n - k) * b * b, 9) DESC, k) AS rn
  FROM cuts WHERE k > 0
)
SELECT station, n AS n_years, CAST(year AS INT) AS break_year, t AS statistic, shift FROM ranked WHERE rn = 1
