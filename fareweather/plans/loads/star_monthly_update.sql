-- uses: parsed_trips, parsed_readings, dim_location
WITH readings AS (
    SELECT *, date_trunc('month', delivered_at)::DATE AS arrived FROM parsed_readings
), known AS (
    SELECT hour_start, min(arrived) AS since FROM readings WHERE hour_start IS NOT NULL GROUP BY ALL
), trips AS (
    SELECT date_trunc('month', file_month)::DATE AS arrived, minutes, total_amount,
           CASE WHEN pickup.since IS NULL OR dropoff.since IS NULL THEN DATE 'infinity'
                ELSE greatest(arrived, pickup.since, dropoff.since) END AS entered
    FROM parsed_trips
    LEFT JOIN known AS pickup ON pickup.hour_start = pu_hour_start
    LEFT JOIN known AS dropoff ON dropoff.hour_start = do_hour_start
), runs AS (
    SELECT arrived AS run_month FROM readings UNION SELECT arrived FROM trips
)
SELECT run_month, (SELECT count(*) FROM known WHERE since <= run_month) AS hours,
       count(*) FILTER (entered <= run_month) AS trip_rows,
       count(minutes) FILTER (entered > run_month) AS waiting_trips,
       count(arrived) FILTER (minutes IS NULL) AS rejected_trips,
       (SELECT count(hour_start) FROM readings JOIN dim_location USING (nta_code)
        WHERE readings.arrived <= run_month) AS temperature_rows,
       count(*) FILTER (entered = run_month AND arrived < run_month) AS released_trips,
       sum(total_amount) FILTER (entered <= run_month AND isfinite(total_amount)) AS revenue
FROM runs LEFT JOIN trips ON arrived <= run_month
GROUP BY run_month
