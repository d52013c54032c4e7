-- uses: parsed_trips, study_hours
SELECT pu_date, time_id AS pu_date_id, do_date, pu_location_id, do_location_id
FROM parsed_trips JOIN study_hours ON hour_start = pu_hour_start
