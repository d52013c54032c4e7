-- uses: usable_readings
SELECT nta_code, hour_start, avg(air_temp) AS air_temp
FROM usable_readings
WHERE nta_code IS NOT NULL
GROUP BY ALL
