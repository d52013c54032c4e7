-- uses: parsed_readings
SELECT sensor_id, date, hour, epoch(hour_start)::BIGINT // 3600 AS time_id FROM parsed_readings
