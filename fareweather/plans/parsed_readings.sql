-- Delivered readings with their day and, if it is valid, their hour.
SELECT *,
       CASE WHEN regexp_full_match(date, '\d\d?/\d\d?/\d{4}') AND date NOT LIKE '%/0000'
            THEN try_strptime(date, '%m/%d/%Y') END AS midnight,
       CASE WHEN hour BETWEEN 0 AND 23 THEN midnight + to_hours(hour) END AS hour_start
FROM sensor_readings
