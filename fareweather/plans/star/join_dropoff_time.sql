-- uses: parsed_trips, study_hours
SELECT pu_date, do_date, time_id AS do_date_id, pu_location_id, do_location_id
FROM parsed_trips JOIN study_hours ON hour_start = do_hour_start
