-- uses: parsed_readings, observed_hours, links
SELECT time_id, location_id, air_temp, install_type, hour_start
FROM parsed_readings JOIN observed_hours USING (hour_start) JOIN links USING (nta_code)
