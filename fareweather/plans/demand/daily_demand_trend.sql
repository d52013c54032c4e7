-- uses: zone_hour_pickups
WITH days AS (
    SELECT location_id, hour_start::DATE AS day, sum(pickups)::BIGINT AS pickups
    FROM zone_hour_pickups
    GROUP BY ALL
)
SELECT location_id, today.day, today.pickups,
       sum(past.pickups) FILTER (past.day > today.day - 7) / 7 AS avg_7_days,
       coalesce(max(past.pickups) FILTER (past.day = today.day - 7), 0) AS week_ago,
       (today.pickups - week_ago) / nullif(week_ago, 0) AS week_change
FROM days AS today JOIN days AS past USING (location_id)
WHERE past.day BETWEEN today.day - 7 AND today.day
GROUP BY location_id, today.day, today.pickups
