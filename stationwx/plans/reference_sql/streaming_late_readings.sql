SELECT 'temperature' AS kind, station, obs_date, obs_time, value, loaded_at,
       CAST(floor(epoch_us(loaded_at) / 86400000000) - (obs_date - DATE '1970-01-01') AS INT) AS delay_days
FROM temperature_readings WHERE NOT (epoch_us(loaded_at) < (CAST(obs_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000)
UNION ALL
SELECT 'precipitation' AS kind, station, obs_date, obs_time, value, loaded_at,
       CAST(floor(epoch_us(loaded_at) / 86400000000) - (obs_date - DATE '1970-01-01') AS INT) AS delay_days
FROM precipitation_readings WHERE NOT (epoch_us(loaded_at) < (CAST(obs_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000)
