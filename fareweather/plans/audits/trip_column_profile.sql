SELECT file_month, column_name, count(*) AS row_count, count(*) - count(value) AS "nulls",
       count(value) - count(number) AS non_finite, count(*) FILTER (number < 0) AS negatives,
       count(*) FILTER (number = 0) AS zeros, count(DISTINCT number + 0.0) AS distinct_values,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS number
    FROM taxi_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount
    ))
)
GROUP BY file_month, column_name
