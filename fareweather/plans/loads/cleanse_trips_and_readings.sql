-- uses: parsed_trips, parsed_readings, sensor_stuck_runs, sensor_peer_outliers
WITH screened AS (
    SELECT *, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
                  - total_amount AS off_by,
           CASE WHEN minutes IS NULL THEN 'bad_time'
                WHEN row_number() OVER (
                    PARTITION BY vendor_id, pu_time, do_time, passenger_count, trip_distance,
                                 ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id,
                                 payment_type, fare_amount, extra, mta_tax, tip_amount,
                                 tolls_amount, improvement_surcharge, total_amount
                ) > 1 THEN 'repeat'
                WHEN minutes < 0 OR isfinite(trip_distance) AND trip_distance <= 0
                    OR isfinite(off_by) AND abs(off_by) > 0.005
                    OR pu_location_id NOT IN (SELECT location_id FROM taxi_zones)
                    OR do_location_id NOT IN (SELECT location_id FROM taxi_zones)
                THEN 'implausible' END AS fault
    FROM parsed_trips
), trips AS (
    SELECT if(minutes IS NULL, NULL, pu_time::DATE) AS day, total_amount AS measure,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN NOT isfinite(measure) THEN 'kept'
                WHEN measure < 0 THEN 'void'
                WHEN row_number() OVER (alike ORDER BY total_amount DESC)
                    <= count(*) FILTER (total_amount < 0) OVER alike THEN 'cancelled'
                ELSE 'kept' END AS outcome
    FROM screened
    WINDOW alike AS (
        PARTITION BY fault, vendor_id, pu_time, do_time, pu_location_id, do_location_id,
                     abs(total_amount)
    )
), readings AS (
    SELECT if(sensor_id IS NULL, NULL, hour_start::DATE) AS day,
           if(isfinite(air_temp), air_temp, NULL) AS measure,
           CASE WHEN day IS NULL THEN 'rejected'
                WHEN row_number() OVER (
                    PARTITION BY sensor_id, hour_start
                    ORDER BY delivered_at DESC, measure DESC NULLS LAST
                ) > 1 THEN 'superseded'
                WHEN measure IS NULL THEN 'no_temperature'
                WHEN EXISTS (
                    FROM sensor_stuck_runs
                    WHERE sensor_id = own.sensor_id AND own.hour_start BETWEEN run_start AND run_end
                ) THEN 'stuck'
                WHEN EXISTS (
                    FROM sensor_peer_outliers
                    WHERE sensor_id = own.sensor_id AND hour_start = own.hour_start
                ) THEN 'outlier'
                ELSE 'kept' END AS outcome
    FROM parsed_readings AS own
)
SELECT source, day, outcome, count(*) AS row_count,
       sum(measure) FILTER (isfinite(measure)) AS measure_sum
FROM (SELECT 'trips' AS source, * FROM trips UNION ALL SELECT 'readings', * FROM readings)
GROUP BY ALL
