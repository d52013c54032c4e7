-- uses: parsed_trips
SELECT pu_location_id AS location_id, pu_hour_start AS hour_start, count(*) AS pickups,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM parsed_trips
WHERE pu_location_id IS NOT NULL AND pu_time IS NOT NULL
GROUP BY ALL
