WITH days AS (
  SELECT station, 'hot' AS kind, obs_date FROM temperature_readings GROUP BY 1, 3 HAVING max(value) >= 25.0
  UNION ALL
  SELECT station, 'dry' AS kind, obs_date FROM precipitation_readings WHERE value IS NOT NULL
  GROUP BY 1, 3 HAVING sum(CAST(value AS DECIMAL(18,6))) < 1.0
), firsts AS (
  SELECT * FROM days d WHERE NOT EXISTS (FROM days b WHERE b.station = d.station AND b.kind = d.kind AND b.obs_date = d.obs_date - 1)
), lasts AS (
  SELECT * FROM days d WHERE NOT EXISTS (FROM days b WHERE b.station = d.station AND b.kind = d.kind AND b.obs_date = d.obs_date + 1)
)
SELECT f.station, f.kind, f.obs_date AS first_date, min(l.obs_date) AS last_date, CAST(min(l.obs_date) - f.obs_date + 1 AS BIGINT) AS n_days
FROM firsts f JOIN lasts l ON l.station = f.station AND l.kind = f.kind AND l.obs_date >= f.obs_date GROUP BY 1, 2, 3
