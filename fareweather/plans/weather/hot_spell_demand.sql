-- uses: measured_zone_hours
SELECT location_id, min(hour_start) AS spell_start, max(hour_start) AS spell_end, count(*) AS hours,
       max(avg_temp) AS peak_temp, sum(pickups)::BIGINT AS pickups
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY hour_start) AS nth
    FROM measured_zone_hours
    WHERE round(avg_temp, 6) >= 85
)
GROUP BY location_id, hour_start - to_hours(nth)
HAVING count(*) >= 3
