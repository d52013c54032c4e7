-- uses: parsed_trips
SELECT * EXCLUDE (pu_time, do_time, pu_hour_start, do_hour_start, minutes)
         REPLACE (pu_time AS pu_date, do_time AS do_date),
       month(pu_time)::INT AS month, day(pu_time)::INT AS pu_day, day(do_time)::INT AS do_day,
       hour(pu_time)::INT AS pu_hour, hour(do_time)::INT AS do_hour
FROM parsed_trips
