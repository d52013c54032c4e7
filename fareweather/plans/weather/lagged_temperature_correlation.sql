-- uses: usable_readings, zone_hour_pickups
WITH warmth AS (
    SELECT boro_name, lag_hours::INT AS lag_hours, hour_start + to_hours(lag_hours) AS later,
           avg(air_temp) AS x
    FROM usable_readings, range(25) AS lags (lag_hours)
    WHERE boro_name IS NOT NULL AND hour_start >= DATE '2018-07-01'
    GROUP BY ALL
), demand AS (
    SELECT boro_name, hour_start AS later, sum(pickups) AS pickups
    FROM zone_hour_pickups JOIN taxi_zones USING (location_id)
    GROUP BY ALL
)
SELECT boro_name, lag_hours, count(*) AS pairs,
       CASE WHEN max(x) - min(x) >= 1e-6 AND max(y) > min(y) THEN corr(y, x) END AS correlation
FROM (SELECT *, coalesce(pickups, 0) AS y FROM warmth LEFT JOIN demand USING (boro_name, later))
WHERE later < DATE '2018-08-01'
GROUP BY boro_name, lag_hours
