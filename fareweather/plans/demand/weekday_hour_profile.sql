-- uses: dim_time, fact_trips
SELECT service_zone, weekday, hour, count(DISTINCT time_id) AS observed_hours,
       count(location_id) AS trips, trips / observed_hours AS avg_trips
FROM (SELECT DISTINCT service_zone FROM taxi_zones WHERE service_zone IS NOT NULL)
JOIN dim_time ON true
LEFT JOIN (
    SELECT service_zone, pu_date_id AS time_id, location_id
    FROM fact_trips JOIN taxi_zones ON location_id = pu_location_id
) USING (service_zone, time_id)
GROUP BY service_zone, weekday, hour
