-- uses: parsed_readings, study_hours, dim_location
SELECT time_id, location_id, air_temp, install_type, hour_start
FROM parsed_readings JOIN study_hours USING (hour_start) JOIN dim_location USING (nta_code)
