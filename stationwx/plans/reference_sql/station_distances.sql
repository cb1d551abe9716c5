SELECT station, 2 * 6367.0 * asin(sqrt(least(pow(sin((radians(lat) - radians(58.4274)) / 2), 2) + cos(radians(58.4274)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(14.826)) / 2), 2), 1.0))) AS distance_km
FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL
