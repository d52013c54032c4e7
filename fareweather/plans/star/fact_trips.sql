-- uses: parsed_trips, study_hours
SELECT vendor_id, pickup.time_id AS pu_date_id, dropoff.time_id AS do_date_id, passenger_count,
       trip_distance, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, pu_hour_start, do_hour_start
FROM parsed_trips
JOIN study_hours AS pickup ON pickup.hour_start = pu_hour_start
JOIN study_hours AS dropoff ON dropoff.hour_start = do_hour_start
