-- uses: parsed_trips, observed_hours
SELECT file_month,
       CASE WHEN coalesce(pu_date, do_date, store_and_fwd_flag) IS NULL
             AND coalesce(vendor_id, passenger_count, trip_distance, ratecode_id, pu_location_id,
                          do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
                          tolls_amount, improvement_surcharge, total_amount) IS NULL
                THEN 'empty_row'
            WHEN pu_time IS NULL THEN 'bad_pickup_time'
            WHEN do_time IS NULL THEN 'bad_dropoff_time'
            WHEN date_trunc('month', pu_time) <> DATE '2018-07-01' THEN 'pickup_outside_period'
            WHEN date_trunc('month', do_time) <> DATE '2018-07-01' THEN 'dropoff_outside_period'
            WHEN pickup.time_id IS NULL THEN 'pickup_hour_missing'
            WHEN dropoff.time_id IS NULL THEN 'dropoff_hour_missing'
            ELSE 'kept' END AS outcome,
       count(*) AS trips, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM parsed_trips
LEFT JOIN observed_hours AS pickup ON pickup.hour_start = pu_hour_start
LEFT JOIN observed_hours AS dropoff ON dropoff.hour_start = do_hour_start
GROUP BY ALL
