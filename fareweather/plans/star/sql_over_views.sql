-- uses: fact_trips
SELECT pu_hour_start::DATE AS day, count(*) AS trips,
       count(*) FILTER (do_hour_start::DATE <> pu_hour_start::DATE) AS ending_on_another_day
FROM fact_trips
GROUP BY ALL
