-- uses: parsed_readings, study_hours
SELECT sensor_id, date, hour, time_id, air_temp
FROM parsed_readings JOIN study_hours USING (hour_start, hour)
