-- uses: parsed_readings
SELECT * EXCLUDE (midnight, hour_start) REPLACE (midnight AS date),
       month(midnight)::INT AS month, day(midnight)::INT AS day
FROM parsed_readings
WHERE date_trunc('month', midnight) = DATE '2018-07-01'
