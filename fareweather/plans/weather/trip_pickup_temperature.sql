-- uses: parsed_trips, zone_hour_temperatures
SELECT pu_time, pu_location_id, do_location_id, total_amount,
       if(hour_start >= pu_hour_start - INTERVAL 3 HOUR, hour_start, NULL) AS temp_hour,
       if(temp_hour IS NOT NULL, avg_temp, NULL) AS avg_temp
FROM parsed_trips
ASOF LEFT JOIN zone_hour_temperatures ON pu_location_id = location_id AND pu_time >= hour_start
WHERE pu_time IS NOT NULL
