-- uses: usable_readings, links
SELECT location_id, hour_start, avg(air_temp) AS avg_temp, count(*) AS readings
FROM usable_readings JOIN links USING (nta_code)
GROUP BY ALL
