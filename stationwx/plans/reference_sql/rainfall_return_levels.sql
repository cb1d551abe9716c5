WITH daily AS (
  SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
), maxima AS (
  SELECT station, year(obs_date) AS year, max(total) AS x FROM daily GROUP BY 1, 2
), ranked AS (
  SELECT station, x, row_number() OVER (PARTITION BY station ORDER BY x) AS i, count(*) OVER (PARTITION BY station) AS n FROM maxima
), fitted AS (
  SELECT station, n, avg(x) AS m, sum(x * (i - 1) / (n - 1)) / n AS b FROM ranked WHERE n >= 10 GROUP BY 1, 2
), years AS (SELECT CAST(unnest([2, 10, 50, 100]) AS INT) AS return_years)
SELECT station, return_years, n AS n_years,
       m - 0.5772156649 * (2 * b - m) / ln(2) - (2 * b - m) / ln(2) * ln(-ln(1 - 1 / return_years)) AS level_mm
FROM fitted CROSS JOIN years
