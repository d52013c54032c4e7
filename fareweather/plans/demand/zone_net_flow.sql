-- uses: parsed_trips
SELECT *, (sum(net_inflow) OVER (
    PARTITION BY location_id, hour_start::DATE ORDER BY hour_start
))::BIGINT AS running_inflow
FROM (
    SELECT location_id, hour_start, count(*) FILTER (flow < 0) AS pickups,
           count(*) FILTER (flow > 0) AS dropoffs, sum(flow)::BIGINT AS net_inflow
    FROM (
        SELECT pu_location_id AS location_id, pu_hour_start AS hour_start, -1 AS flow
        FROM parsed_trips
        UNION ALL SELECT do_location_id, do_hour_start, 1 FROM parsed_trips
    )
    WHERE location_id IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
)
