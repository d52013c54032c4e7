WITH routes AS (
    SELECT pu_location_id, do_location_id, count(*) AS trips
    FROM taxi_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT pu_location_id,
       (row_number() OVER (origin ORDER BY trips DESC, do_location_id))::INT AS rank,
       do_location_id, pickup.nta_name AS pu_name, dropoff.nta_name AS do_name, trips,
       trips / sum(trips) OVER origin AS share
FROM routes
LEFT JOIN taxi_zones AS pickup ON pickup.location_id = pu_location_id
LEFT JOIN taxi_zones AS dropoff ON dropoff.location_id = do_location_id
WINDOW origin AS (PARTITION BY pu_location_id)
QUALIFY rank <= 5
