-- uses: dim_location, fact_trips, fact_temperatures
SELECT pu_hour_start, do_hour_start, pu_location_id, do_location_id, total_amount,
       (SELECT max(boro_name) FROM dim_location WHERE location_id = pu_location_id) AS pu_boro,
       (SELECT max(boro_name) FROM dim_location WHERE location_id = do_location_id) AS do_boro,
       (SELECT avg(air_temp) FROM fact_temperatures
        WHERE location_id = pu_location_id AND time_id = pu_date_id AND isfinite(air_temp)
       ) AS pu_temp,
       (SELECT avg(air_temp) FROM fact_temperatures
        WHERE location_id = do_location_id AND time_id = do_date_id AND isfinite(air_temp)
       ) AS do_temp
FROM fact_trips
