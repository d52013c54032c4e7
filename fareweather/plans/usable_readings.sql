-- uses: parsed_readings
SELECT * FROM parsed_readings WHERE hour_start IS NOT NULL AND isfinite(air_temp)
