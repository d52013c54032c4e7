-- uses: dim_location
SELECT sensor_id, date, hour, air_temp, nta_code, nta_name, location_id
FROM sensor_readings JOIN dim_location USING (nta_code)
