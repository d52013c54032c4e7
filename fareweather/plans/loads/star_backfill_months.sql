-- uses: observed_hours, parsed_trips, parsed_readings, dim_location
WITH months AS (
    SELECT date_trunc('month', hour_start)::DATE AS month_start, count(*) AS hours
    FROM observed_hours
    GROUP BY ALL
), trips AS (
    SELECT date_trunc('month', pu_time)::DATE AS month_start, count(*) AS trip_rows
    FROM parsed_trips
    WHERE pu_hour_start IN (SELECT hour_start FROM observed_hours)
      AND do_hour_start IN (SELECT hour_start FROM observed_hours)
    GROUP BY ALL
), temperatures AS (
    SELECT date_trunc('month', hour_start)::DATE AS month_start, count(*) AS temperature_rows
    FROM parsed_readings JOIN dim_location USING (nta_code)
    GROUP BY ALL
)
SELECT month_start, hours, day(last_day(month_start)) * 24 AS expected_hours,
       hours = expected_hours AS complete, coalesce(trip_rows, 0) AS trip_rows,
       coalesce(temperature_rows, 0) AS temperature_rows
FROM months LEFT JOIN trips USING (month_start) LEFT JOIN temperatures USING (month_start)
