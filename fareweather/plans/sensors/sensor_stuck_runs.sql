-- uses: sensor_hours
SELECT sensor_id, min(hour_start) AS run_start, max(hour_start) AS run_end, count(*) AS hours,
       top_temp AS air_temp
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, top_temp ORDER BY hour_start) AS nth
    FROM sensor_hours
)
GROUP BY sensor_id, top_temp, hour_start - to_hours(nth)
HAVING count(*) >= 6
