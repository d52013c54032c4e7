-- uses: zone_hour_temperatures, zone_hour_pickups
SELECT location_id, hour_start, avg_temp, coalesce(readings, 0) AS readings,
       coalesce(pickups, 0) AS pickups, revenue
FROM zone_hour_temperatures FULL JOIN zone_hour_pickups USING (location_id, hour_start)
