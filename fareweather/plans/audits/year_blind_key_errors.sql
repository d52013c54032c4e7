-- uses: parsed_trips, study_hours
SELECT date_trunc('month', pu_time)::DATE AS pickup_month,
       date_trunc('month', do_time)::DATE AS dropoff_month, count(*) AS trips,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM parsed_trips
JOIN study_hours AS pickup
  ON pickup.month = month(pu_time) AND pickup.day = day(pu_time) AND pickup.hour = hour(pu_time)
JOIN study_hours AS dropoff
  ON dropoff.month = month(pu_time) AND dropoff.day = day(do_time) AND dropoff.hour = hour(do_time)
WHERE pickup.hour_start <> pu_hour_start OR dropoff.hour_start <> do_hour_start
GROUP BY ALL
