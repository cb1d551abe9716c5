WITH r AS (
  SELECT CAST(year(obs_date) AS INT) AS year, station, value FROM temperature_readings
  WHERE value IS NOT NULL AND obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01'
), ranked AS (
  SELECT year, station, value,
         ROW_NUMBER() OVER (PARTITION BY year ORDER BY value DESC, CAST(station AS VARCHAR) DESC) AS hi,
         ROW_NUMBER() OVER (PARTITION BY year ORDER BY value ASC, CAST(station AS VARCHAR) ASC) AS lo
  FROM r
)
SELECT year, 'max' AS kind, station, value FROM ranked WHERE hi = 1
UNION ALL
SELECT year, 'min' AS kind, station, value FROM ranked WHERE lo = 1
