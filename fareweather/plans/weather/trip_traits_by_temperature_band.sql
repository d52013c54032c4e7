-- uses: parsed_trips, zone_hour_temperatures
SELECT (floor(round(avg_temp, 6) / 5) * 5)::BIGINT AS band, count(*) AS trips,
       avg(trip_distance) FILTER (moved) AS avg_distance,
       avg((trip_distance < 1)::INT) FILTER (moved) AS short_share,
       avg(passenger_count) AS avg_passengers,
       sum(tip_amount) FILTER (paid) / sum(fare_amount) FILTER (paid) AS tip_rate
FROM (
    SELECT *, isfinite(trip_distance) AND trip_distance > 0 AS moved,
           isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0 AS paid
    FROM parsed_trips
    JOIN zone_hour_temperatures ON pu_location_id = location_id AND pu_hour_start = hour_start
)
GROUP BY band
