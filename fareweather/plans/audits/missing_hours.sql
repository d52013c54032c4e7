-- uses: observed_hours, parsed_trips
SELECT hour_start,
       (SELECT count(*) FROM parsed_trips WHERE pu_hour_start = hour_start) AS pickups,
       (SELECT count(*) FROM parsed_trips WHERE do_hour_start = hour_start) AS dropoffs
FROM (
    SELECT unnest(range(opening, opening + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT date_trunc('month', hour_start)::TIMESTAMP AS opening FROM observed_hours)
    EXCEPT SELECT hour_start FROM observed_hours
)
