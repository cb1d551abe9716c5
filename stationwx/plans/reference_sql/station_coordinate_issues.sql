SELECT station, station_name, lat, lon,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
            WHEN lat = 0 AND lon = 0 THEN 'placeholder_zero'
            ELSE 'out_of_range' END AS issue
FROM stations
WHERE lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)
   OR isnan(lat) OR isnan(lon) OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
