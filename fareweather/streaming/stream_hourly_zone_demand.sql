-- uses: zone_hour_pickups
SELECT * FROM zone_hour_pickups
