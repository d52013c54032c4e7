-- uses: zone_hour_pickups, zone_hour_temperatures
SELECT location_id, hour_start, pickups, readings, avg_temp
FROM zone_hour_pickups JOIN zone_hour_temperatures USING (location_id, hour_start)
