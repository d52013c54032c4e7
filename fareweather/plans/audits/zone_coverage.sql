-- uses: links
WITH sensed AS (
    SELECT location_id AS zone, sensor_id FROM sensor_readings JOIN links USING (nta_code)
), counts AS (
    SELECT id AS location_id,
           (SELECT count(*) FROM taxi_trips WHERE pu_location_id = id) AS pickups,
           (SELECT count(*) FROM taxi_trips WHERE do_location_id = id) AS dropoffs,
           (SELECT count(*) FROM links WHERE links.location_id = id) AS ntas,
           (SELECT count(DISTINCT sensor_id) FROM sensed WHERE zone = id) AS sensors,
           (SELECT count(*) FROM sensed WHERE zone = id) AS readings
    FROM (
        SELECT location_id AS id FROM taxi_zones
        UNION SELECT pu_location_id FROM taxi_trips
        UNION SELECT do_location_id FROM taxi_trips
    )
    WHERE id IS NOT NULL
)
SELECT location_id,
       CASE WHEN location_id NOT IN (SELECT location_id FROM taxi_zones) THEN 'unknown_id'
            WHEN ntas = 0 THEN 'unlinked'
            WHEN readings = 0 THEN 'no_readings'
            ELSE 'covered' END AS status,
       pickups, dropoffs, ntas, sensors, readings
FROM counts
