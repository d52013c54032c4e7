-- uses: usable_readings
SELECT sensor_id, hour_start, avg(air_temp) AS mean_temp, max(air_temp) AS top_temp,
       lead(hour_start) OVER in_order AS next_hour, lead(avg(air_temp)) OVER in_order AS next_temp
FROM usable_readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, hour_start
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY hour_start)
