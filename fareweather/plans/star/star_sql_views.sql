-- uses: dim_location, fact_trips, fact_temperatures
SELECT boro_name, (dayofweek(hour_start) + 1)::INT AS weekday,
       count(*) FILTER (is_trip) AS trip_rows, count(*) FILTER (NOT is_trip) AS temperature_rows,
       avg(air_temp) FILTER (isfinite(air_temp)) AS avg_temp
FROM (
    SELECT false AS is_trip, location_id, hour_start, air_temp FROM fact_temperatures
    UNION ALL SELECT true, pu_location_id, pu_hour_start, NULL FROM fact_trips
)
JOIN taxi_zones USING (location_id)
WHERE location_id IN (SELECT location_id FROM dim_location)
GROUP BY ALL
