-- uses: sensor_hours
SELECT sensor_id, hour_start + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour_start, next_hour) - 1 AS gap_hours
FROM sensor_hours
WHERE gap_hours > 0
