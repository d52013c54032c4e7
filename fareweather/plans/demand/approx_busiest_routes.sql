SELECT *
FROM (
    SELECT pu_location_id, do_location_id, count(*) AS estimated_trips,
           (sum(count(*)) OVER ())::BIGINT AS total_trips
    FROM taxi_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY pu_location_id, do_location_id
)
WHERE estimated_trips >= 0.002 * total_trips
