SELECT DISTINCT station, obs_date, obs_time, value, quality, loaded_at
FROM temperature_readings WHERE value > 25.0
