-- uses: links
WITH RECURSIVE reach (location_id, reached) AS (
    SELECT location_id, location_id FROM links
    UNION
    SELECT reach.location_id, onward.location_id
    FROM reach
    JOIN links AS here ON here.location_id = reached
    JOIN links AS onward ON onward.nta_code = here.nta_code
), codes AS (
    SELECT DISTINCT reach.location_id, nta_code FROM reach JOIN links ON links.location_id = reached
), zone_side AS (
    SELECT location_id, min(reached) AS region_id, count(DISTINCT reached) AS region_zones,
           count(pu_location_id) AS region_pickups
    FROM reach LEFT JOIN taxi_trips ON pu_location_id = reached
    GROUP BY ALL
), code_side AS (
    SELECT location_id, count(DISTINCT nta_code) AS region_ntas,
           count(delivered_at) AS region_readings
    FROM codes LEFT JOIN sensor_readings USING (nta_code)
    GROUP BY ALL
)
SELECT location_id, region_id, region_zones, region_ntas, region_pickups, region_readings
FROM zone_side JOIN code_side USING (location_id)
