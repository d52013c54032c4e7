-- uses: observed_hours
SELECT * EXCLUDE (hour_start) FROM observed_hours
