-- uses: usable_readings
WITH hot AS (
    SELECT *, hour_start - INTERVAL 2 HOUR
              > lag(hour_start) OVER (PARTITION BY sensor_id ORDER BY hour_start) AS opens
    FROM usable_readings
    WHERE sensor_id IS NOT NULL AND air_temp >= 85
)
SELECT sensor_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS readings, max(air_temp) AS peak_temp
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY hour_start) AS episode
    FROM hot
)
GROUP BY sensor_id, episode
