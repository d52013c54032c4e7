SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
            WHEN 4 THEN 'dispute' ELSE 'unknown' END AS label,
       count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       sum(tip_amount) FILTER (isfinite(tip_amount)) AS tips
FROM taxi_trips
GROUP BY payment_type
