-- uses: parsed_readings
SELECT DISTINCT hour_start, year(hour_start)::INT AS year, month(hour_start)::INT AS month,
       day(hour_start)::INT AS day, (dayofweek(hour_start) + 1)::INT AS weekday, hour,
       epoch(hour_start)::BIGINT // 3600 AS time_id
FROM parsed_readings
WHERE hour_start IS NOT NULL
