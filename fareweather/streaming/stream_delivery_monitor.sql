-- uses: parsed_readings
SELECT delivered_at::DATE AS delivery_day, count(*) AS readings,
       sum(
           5 - list_count([sensor_id, date, install_type, boro_name, nta_code])
           + len(list_filter([air_temp, hour, latitude, longitude, year],
                             lambda cell: cell IS NULL OR isnan(cell)))
       )::BIGINT AS missing_cells,
       count(*) - count(hour_start) AS bad_time,
       count(*) FILTER (delivered_at > hour_start + INTERVAL 48 HOUR) AS late,
       missing_cells = 0 AND bad_time = 0 AS passed
FROM parsed_readings
GROUP BY delivery_day
