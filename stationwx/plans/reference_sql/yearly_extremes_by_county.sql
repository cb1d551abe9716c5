WITH m AS (SELECT DISTINCT county, station FROM region_stations), r AS (
  SELECT m.county, CAST(year(obs_date) AS INT) AS year, t.station, t.value
  FROM temperature_readings t JOIN m ON t.station = m.station
  WHERE t.value IS NOT NULL AND t.obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01'
), ranked AS (
  SELECT county, year, station, value,
         ROW_NUMBER() OVER (PARTITION BY county, year ORDER BY value DESC, CAST(station AS VARCHAR) DESC) AS hi,
         ROW_NUMBER() OVER (PARTITION BY county, year ORDER BY value ASC, CAST(station AS VARCHAR) ASC) AS lo
  FROM r
)
SELECT county, year, 'max' AS kind, station, value FROM ranked WHERE hi = 1
UNION ALL
SELECT county, year, 'min' AS kind, station, value FROM ranked WHERE lo = 1
