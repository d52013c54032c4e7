-- uses: parsed_readings
SELECT *, min(delivered_at) OVER (PARTITION BY sensor_id, hour_start) AS first_delivered_at
FROM (
    SELECT sensor_id, hour_start, if(isfinite(air_temp), air_temp, NULL) AS air_temp, nta_code,
           delivered_at
    FROM parsed_readings
    WHERE sensor_id IS NOT NULL AND hour_start IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, hour_start
    ORDER BY delivered_at DESC, air_temp DESC NULLS LAST, nta_code NULLS LAST
) = 1
