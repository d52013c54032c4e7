-- uses: nta_hour_temperatures
SELECT nta_code, count(*) AS hours, avg(excess) AS mean_excess,
       avg(excess) FILTER (hour(hour_start) <= 5) AS night_excess,
       (rank() OVER (ORDER BY round(avg(excess), 6) DESC))::INT AS rank
FROM (
    SELECT *, air_temp - avg(air_temp) OVER (PARTITION BY hour_start) AS excess
    FROM nta_hour_temperatures
    QUALIFY count(*) OVER (PARTITION BY hour_start) >= 2
)
GROUP BY nta_code
