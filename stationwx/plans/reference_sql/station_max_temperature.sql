SELECT station, max(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL GROUP BY station
