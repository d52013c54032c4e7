-- uses: study_hours, fact_trips
SELECT hour_start, weekday,
       (SELECT count(*) FROM fact_trips WHERE pu_date_id = time_id) AS pickups,
       (SELECT count(*) FROM fact_trips WHERE do_date_id = time_id) AS dropoffs,
       coalesce(
           (SELECT sum(passenger_count) FROM fact_trips WHERE pu_date_id = time_id), 0
       )::BIGINT AS passengers
FROM study_hours
