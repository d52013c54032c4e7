-- uses: fact_trips
SELECT CASE grouping(boro_name, pu_location_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough'
            ELSE 'all' END AS level,
       boro_name, pu_location_id, count(*) AS trips,
       sum(fare_amount) FILTER (isfinite(fare_amount)) AS fares,
       sum(tip_amount) FILTER (isfinite(tip_amount)) AS tips,
       sum(tolls_amount) FILTER (isfinite(tolls_amount)) AS tolls,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM fact_trips LEFT JOIN taxi_zones ON location_id = pu_location_id
GROUP BY ROLLUP (boro_name, pu_location_id)
