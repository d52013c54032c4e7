-- uses: nta_hour_temperatures
SELECT nta_code, hour_start::DATE AS day, count(*) AS hours, min(air_temp) AS min_temp,
       max(air_temp) AS max_temp, avg(air_temp) AS mean_temp,
       first(hour(hour_start) ORDER BY round(air_temp, 6) DESC, hour_start)::INT AS hottest_hour,
       count(*) FILTER (round(air_temp, 6) >= 85) AS hot_hours
FROM nta_hour_temperatures
GROUP BY ALL
