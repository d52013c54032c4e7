-- uses: usable_readings
SELECT *, median(sensor_temp) OVER peers AS median_temp, sensor_temp - median_temp AS deviation,
       count(*) OVER peers AS sensors
FROM (
    SELECT nta_code, hour_start, sensor_id, avg(air_temp) AS sensor_temp
    FROM usable_readings
    WHERE sensor_id IS NOT NULL AND nta_code IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY nta_code, hour_start)
QUALIFY sensors >= 3 AND round(abs(deviation), 6) > 8
