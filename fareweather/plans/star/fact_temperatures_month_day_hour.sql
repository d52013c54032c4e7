-- uses: parsed_readings, study_hours, dim_location
SELECT time_id, location_id, air_temp, install_type, known.hour_start
FROM parsed_readings AS reading
JOIN study_hours AS known
  ON known.month = month(midnight) AND known.day = day(midnight) AND known.hour = reading.hour
JOIN dim_location USING (nta_code)
