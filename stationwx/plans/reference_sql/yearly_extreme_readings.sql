WITH r AS (
  SELECT CAST(year(obs_date) AS INT) AS year, station, value FROM temperature_readings
  WHERE value IS NOT NULL AND obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01'
), e AS (SELECT year, max(value) AS hi, min(value) AS lo FROM r GROUP BY year)
SELECT r.year, 'max' AS kind, r.station, r.value FROM r JOIN e ON r.year = e.year AND r.value = e.hi
UNION ALL
SELECT r.year, 'min' AS kind, r.station, r.value FROM r JOIN e ON r.year = e.year AND r.value = e.lo
