-- uses: parsed_trips
SELECT file_month, date_trunc('month', pu_time)::DATE AS pickup_month, count(*) AS trips,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM parsed_trips
GROUP BY ALL
