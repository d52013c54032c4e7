-- uses: parsed_trips
WITH flagged AS (
    SELECT file_month, vendor_id, minutes < 0 AS backwards,
           isfinite(trip_distance) AND trip_distance <= 0 AS standing,
           isfinite(total_amount) AND total_amount < 0 AS negative,
           fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
               - total_amount AS off_by,
           isfinite(off_by) AND abs(off_by) > 0.005 AS mismatched,
           (pu_location_id IS NOT NULL AND pickup.location_id IS NULL)
               OR (do_location_id IS NOT NULL AND dropoff.location_id IS NULL) AS unlisted
    FROM parsed_trips
    LEFT JOIN taxi_zones AS pickup ON pickup.location_id = pu_location_id
    LEFT JOIN taxi_zones AS dropoff ON dropoff.location_id = do_location_id
)
SELECT file_month, vendor_id, count(*) AS trips, count(*) FILTER (backwards) AS ends_before_start,
       count(*) FILTER (standing) AS no_distance, count(*) FILTER (negative) AS negative_total,
       count(*) FILTER (mismatched) AS total_mismatch, count(*) FILTER (unlisted) AS unknown_zone,
       count(*) FILTER (backwards OR standing OR negative OR mismatched OR unlisted) AS any_rule
FROM flagged
GROUP BY ALL
