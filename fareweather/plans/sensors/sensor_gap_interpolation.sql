-- uses: sensor_hours
SELECT sensor_id, hour_start, mean_temp AS air_temp, false AS interpolated FROM sensor_hours
UNION ALL
SELECT sensor_id, hour_start + to_hours(step),
       (mean_temp * (span - step) + next_temp * step) / span, true
FROM (SELECT *, date_diff('hour', hour_start, next_hour) AS span FROM sensor_hours)
JOIN range(1, 7) AS steps (step) ON step < span AND span <= 7
