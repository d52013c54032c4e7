-- uses: parsed_trips
SELECT * EXCLUDE (durations), durations[(timed_trips + 1) // 2] AS median_minutes,
       durations[(9 * timed_trips + 9) // 10] AS p90_minutes
FROM (
    SELECT pu_location_id, do_location_id, count(*) AS trips,
           avg(trip_distance) FILTER (isfinite(trip_distance)) AS avg_distance,
           count(*) FILTER (minutes >= 0) AS timed_trips,
           list(minutes ORDER BY minutes) FILTER (minutes >= 0) AS durations
    FROM parsed_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL
)
