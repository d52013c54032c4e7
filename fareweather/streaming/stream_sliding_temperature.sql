-- uses: usable_readings
SELECT nta_code, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS readings,
       avg(air_temp) AS avg_temp, min(air_temp) AS min_temp, max(air_temp) AS max_temp
FROM (
    SELECT *, hour_start - to_hours(hour % 6 + unnest([0, 6, 12, 18])) AS window_start
    FROM usable_readings
    WHERE nta_code IS NOT NULL
)
GROUP BY ALL
