-- uses: usable_readings
SELECT DISTINCT sensor_id, hour_start, air_temp FROM usable_readings WHERE sensor_id IS NOT NULL
