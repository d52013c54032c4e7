-- uses: fact_trips
SELECT pu_location_id, do_location_id, count(*) AS trips,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM fact_trips
GROUP BY ALL
