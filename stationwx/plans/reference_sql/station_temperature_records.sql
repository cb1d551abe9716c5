WITH r AS (SELECT station, value, obs_date FROM temperature_readings WHERE value IS NOT NULL),
e AS (SELECT station, max(value) AS hi, min(value) AS lo FROM r GROUP BY station)
SELECT r.station, 'max' AS kind, e.hi AS value, min(r.obs_date) AS first_date, max(r.obs_date) AS last_date,
       count(*) AS n_readings
FROM r JOIN e ON r.station = e.station AND r.value = e.hi GROUP BY r.station, e.hi
UNION ALL
SELECT r.station, 'min' AS kind, e.lo AS value, min(r.obs_date), max(r.obs_date), count(*)
FROM r JOIN e ON r.station = e.station AND r.value = e.lo GROUP BY r.station, e.lo
