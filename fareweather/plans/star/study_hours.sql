-- uses: observed_hours
SELECT * FROM observed_hours WHERE year = 2018 AND month = 7
