SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,1))) AS DOUBLE) AS daily_precip,
       count(*) AS n_readings
FROM precipitation_readings WHERE value IS NOT NULL AND epoch_us(loaded_at) < (CAST(obs_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000
GROUP BY station, obs_date
