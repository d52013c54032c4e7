-- uses: measured_zone_hours
SELECT location_id, count(*) AS hours, avg(avg_temp) AS mean_temp, avg(pickups) AS mean_pickups,
       CASE WHEN max(avg_temp) - min(avg_temp) >= 1e-6
            THEN regr_slope(pickups, avg_temp) END AS slope,
       CASE WHEN max(avg_temp) - min(avg_temp) >= 1e-6 AND max(pickups) > min(pickups)
            THEN corr(pickups, avg_temp) END AS correlation
FROM measured_zone_hours
GROUP BY location_id
