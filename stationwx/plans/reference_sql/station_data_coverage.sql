SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, count(*) AS n_readings,
       CAST(count(DISTINCT obs_date) AS INT) AS n_days,
       CAST(day(last_day(min(obs_date))) AS INT) AS days_in_month,
       count(DISTINCT obs_date) / day(last_day(min(obs_date))) AS coverage
FROM temperature_readings WHERE value IS NOT NULL
GROUP BY 1, 2, 3
