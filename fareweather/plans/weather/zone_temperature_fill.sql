-- uses: study_hours, usable_readings, zone_hour_temperatures
WITH boroughs AS (
    SELECT boro_name, hour_start, avg(air_temp) AS avg_temp, count(*) AS readings
    FROM usable_readings
    GROUP BY ALL
), city AS (
    SELECT hour_start, avg(air_temp) AS avg_temp, count(*) AS readings
    FROM usable_readings
    GROUP BY ALL
), offers AS (
    SELECT 1 AS choice, 'zone' AS source, * FROM zone_hour_temperatures
    UNION ALL
    SELECT 2, 'borough', location_id, hour_start, avg_temp, readings
    FROM taxi_zones JOIN boroughs USING (boro_name)
    UNION ALL SELECT 3, 'city', location_id, city.* FROM taxi_zones, city
    UNION ALL SELECT 4, 'none', location_id, hour_start, NULL, 0 FROM taxi_zones, study_hours
)
SELECT location_id, hour_start, source, avg_temp, readings
FROM offers JOIN study_hours USING (hour_start)
QUALIFY choice = min(choice) OVER (PARTITION BY location_id, hour_start)
