-- uses: usable_readings
WITH means AS (
    SELECT nta_code, hour_start, install_type, avg(air_temp) AS air_temp
    FROM usable_readings
    GROUP BY ALL
)
SELECT install_type, hour(hour_start)::INT AS hour_of_day, count(*) AS comparisons,
       avg(difference) AS mean_difference
FROM (
    SELECT nta_code, hour_start, own.install_type, avg(own.air_temp - other.air_temp) AS difference
    FROM means AS own JOIN means AS other USING (nta_code, hour_start)
    WHERE own.install_type <> other.install_type
    GROUP BY ALL
)
GROUP BY ALL
