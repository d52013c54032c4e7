-- uses: parsed_trips
WITH travelling AS (
    SELECT unnest(range(greatest(pu_time, TIMESTAMP '2018-07-01'),
                        least(do_time, TIMESTAMP '2018-08-01'), INTERVAL 1 MINUTE)) AS moment,
           1 AS trip
    FROM parsed_trips
    WHERE minutes > 0
), per_minute AS (
    SELECT moment, count(trip) AS trips
    FROM range(TIMESTAMP '2018-07-01', TIMESTAMP '2018-08-01', INTERVAL 1 MINUTE) AS clock (moment)
    LEFT JOIN travelling USING (moment)
    GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, max(trips) AS peak_trips,
       first(minute(moment) ORDER BY trips DESC, moment)::INT AS peak_minute,
       sum(trips)::BIGINT AS trip_minutes
FROM per_minute
GROUP BY ALL
