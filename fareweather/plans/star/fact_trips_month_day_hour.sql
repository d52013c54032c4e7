-- uses: parsed_trips, study_hours
SELECT vendor_id, pickup.time_id AS pu_date_id, dropoff.time_id AS do_date_id, passenger_count,
       trip_distance, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount,
       pickup.hour_start AS pu_hour_start, dropoff.hour_start AS do_hour_start
FROM parsed_trips
JOIN study_hours AS pickup
  ON pickup.month = month(pu_time) AND pickup.day = day(pu_time) AND pickup.hour = hour(pu_time)
JOIN study_hours AS dropoff
  ON dropoff.month = month(pu_time) AND dropoff.day = day(do_time) AND dropoff.hour = hour(do_time)
