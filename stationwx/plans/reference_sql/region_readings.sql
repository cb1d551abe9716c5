SELECT * FROM temperature_readings
WHERE station IN (SELECT DISTINCT station FROM region_stations WHERE county = 'Östmark')
