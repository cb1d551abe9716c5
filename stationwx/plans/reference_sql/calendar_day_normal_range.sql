WITH days AS (
  SELECT station, dayofyear(make_date(2000, month(obs_date), day(obs_date))) AS d, CAST((min(CAST(value AS DECIMAL(18,6))) + max(CAST(value AS DECIMAL(18,6)))) / 2 AS DOUBLE) AS m
  FROM temperature_readings WHERE value IS NOT NULL AND obs_date BETWEEN DATE '1950-01-01' AND DATE '1980-12-31' GROUP BY station, obs_date
), calendar AS (SELECT CAST(unnest(range(1, 367)) AS INT) AS d), ranges AS (
  SELECT station, c.d, count(*) AS n, list_sort(list(m)) AS v
  FROM days JOIN calendar c ON least(abs(days.d - c.d), 366 - abs(days.d - c.d)) <= 7 GROUP BY 1, 2
)
SELECT station, CAST(month(DATE '2000-01-01' + d - 1) AS INT) AS month, CAST(day(DATE '2000-01-01' + d - 1) AS INT) AS day, n AS n_values,
       v[CAST(ceil(n * 0.1) AS INT)] AS p10, v[CAST(ceil(n * 0.5) AS INT)] AS p50, v[CAST(ceil(n * 0.9) AS INT)] AS p90
FROM ranges
