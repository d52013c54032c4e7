-- uses: measured_zone_hours, fact_trips
SELECT (floor(round(avg_temp, 6) / 5) * 5)::BIGINT AS band,
       count(DISTINCT (location_id, hour_start)) AS zone_hours, count(pu_date_id) AS trips,
       trips / zone_hours AS trips_per_zone_hour
FROM measured_zone_hours
LEFT JOIN fact_trips ON pu_location_id = location_id AND pu_hour_start = hour_start
GROUP BY band
