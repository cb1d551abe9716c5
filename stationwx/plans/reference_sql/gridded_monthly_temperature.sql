WITH d AS (
  SELECT station, obs_date, CAST(min(value) AS DECIMAL(18,1)) + CAST(max(value) AS DECIMAL(18,1)) AS s2
  FROM temperature_readings WHERE value IS NOT NULL AND obs_date >= DATE '1960-01-01' AND obs_date < DATE '2015-01-01'
  GROUP BY station, obs_date
), m AS (
  SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, CAST(sum(s2) AS DOUBLE) / (2 * count(*)) AS mean_temp
  FROM d GROUP BY 1, 2, 3
), s AS (
  SELECT station, lat, lon FROM stations
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
), c AS (
  SELECT a.range * 0.5 + 0.25 AS cell_lat, b.range * 0.5 + 0.25 AS cell_lon FROM range(-180, 180) a, range(-360, 360) b
), n AS (
  SELECT station, CAST(cell_lat AS DOUBLE) AS cell_lat, CAST(cell_lon AS DOUBLE) AS cell_lon,
         2 * 6367.0 * asin(sqrt(least(pow(sin(radians(cell_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(cell_lat)) * pow(sin(radians(cell_lon - lon) / 2), 2), 1.0))) AS distance_km
  FROM s JOIN c ON cell_lat BETWEEN lat - 2 AND lat + 2
)
SELECT year, month, cell_lat, cell_lon, count(*) AS n_stations,
       sum(exp(-pow(distance_km / 150, 2)) * mean_temp) / sum(exp(-pow(distance_km / 150, 2))) AS mean_temp
FROM m JOIN n ON m.station = n.station WHERE distance_km <= 150 GROUP BY 1, 2, 3, 4
