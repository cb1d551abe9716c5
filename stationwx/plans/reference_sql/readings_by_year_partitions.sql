SELECT CAST(year(obs_date) AS INT) AS year, count(*) AS n_rows, count(DISTINCT station) AS n_stations,
       min(obs_date) AS min_date, max(obs_date) AS max_date
FROM temperature_readings GROUP BY 1
