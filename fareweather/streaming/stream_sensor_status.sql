-- uses: parsed_readings
SELECT sensor_id, count(*) AS readings, count(*) FILTER (usable IS NOT TRUE) AS unusable,
       min(hour_start) FILTER (usable) AS first_hour, max(hour_start) FILTER (usable) AS last_hour,
       last(air_temp ORDER BY hour_start, delivered_at, air_temp) FILTER (usable) AS last_temp,
       max(delivered_at) AS last_delivered_at
FROM (SELECT *, hour_start IS NOT NULL AND isfinite(air_temp) AS usable FROM parsed_readings)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
