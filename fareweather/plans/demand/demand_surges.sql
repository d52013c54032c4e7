-- uses: zone_hour_pickups
-- July 2018 has 9 weekend days and 22 others.
WITH cells AS (
    SELECT *, isodow(hour_start) >= 6 AS weekend, if(weekend, 8, 21) AS other_days
    FROM zone_hour_pickups
    WHERE date_trunc('month', hour_start) = DATE '2018-07-01'
)
SELECT location_id, hour_start, pickups, elsewhen / other_days AS baseline
FROM (
    SELECT *, coalesce(sum(pickups) OVER (
        PARTITION BY location_id, weekend, hour(hour_start)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), 0) AS elsewhen
    FROM cells
)
WHERE pickups >= 3 AND pickups * other_days > 3 * elsewhen
