-- uses: parsed_trips
SELECT (dayofweek(pu_time) + 1)::INT AS weekday, count(*) AS pickups,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM parsed_trips
WHERE pu_time IS NOT NULL
GROUP BY ALL
