-- uses: parsed_trips
SELECT day(pu_time)::INT AS day, count(*) AS pickups,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM parsed_trips
WHERE pu_time IS NOT NULL
GROUP BY ALL
