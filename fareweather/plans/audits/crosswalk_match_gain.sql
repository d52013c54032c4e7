-- uses: nta_rows, name_matches
WITH pieces AS (
    SELECT location_id, nta_code, nullif(translate(
        trim(unnest(regexp_split_to_array(nta_name, '[/-]')), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS piece
    FROM (SELECT * FROM taxi_zones UNION ALL BY NAME SELECT * FROM nta_rows)
), pairs AS (
    SELECT 'whole' AS mode, location_id, nta_code
    FROM taxi_zones JOIN nta_rows USING (nta_name)
    UNION ALL
    SELECT 'split', location_id, nta_code FROM name_matches
    UNION ALL
    SELECT 'same_borough', location_id, nta_code FROM name_matches
    WHERE zone_boro_name = nta_boro_name
    UNION ALL
    SELECT 'normalised', zone.location_id, nta.nta_code
    FROM pieces AS zone JOIN pieces AS nta USING (piece)
    WHERE zone.location_id IS NOT NULL AND nta.location_id IS NULL
)
SELECT mode, count(location_id) AS matches,
       count(DISTINCT (location_id, nta_code)) FILTER (nta_code IS NOT NULL) AS links,
       count(DISTINCT location_id) AS zones,
       (SELECT count(*) FROM taxi_trips
        WHERE pu_location_id IN (SELECT location_id FROM pairs WHERE mode = modes.mode)) AS pickups
FROM (VALUES ('whole'), ('split'), ('same_borough'), ('normalised')) AS modes (mode)
LEFT JOIN pairs USING (mode)
GROUP BY mode
