-- uses: trip_line_cells
SELECT longs[1] AS vendor_id, times[1] AS pu_date, times[2] AS do_date, ints[4] AS passenger_count,
       doubles[5] AS trip_distance, longs[6] AS ratecode_id, cells[7] AS store_and_fwd_flag,
       longs[8] AS pu_location_id, longs[9] AS do_location_id, ints[10] AS payment_type,
       doubles[11] AS fare_amount, doubles[12] AS extra, doubles[13] AS mta_tax,
       doubles[14] AS tip_amount, doubles[15] AS tolls_amount,
       doubles[16] AS improvement_surcharge, doubles[17] AS total_amount,
       month(pu_date)::INT AS month, day(pu_date)::INT AS pu_day, day(do_date)::INT AS do_day,
       hour(pu_date)::INT AS pu_hour, hour(do_date)::INT AS do_hour
FROM trip_line_cells
WHERE NOT blank
