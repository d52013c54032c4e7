-- uses: parsed_readings
WITH places AS (
    SELECT sensor_id, hour_start, min(nta_code) AS nta_code
    FROM parsed_readings
    WHERE sensor_id IS NOT NULL AND nta_code IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
), stays AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY hour_start)
            - row_number() OVER (PARTITION BY sensor_id, nta_code ORDER BY hour_start) AS stay
    FROM places
)
SELECT sensor_id, min(hour_start) AS valid_from,
       lead(min(hour_start)) OVER (PARTITION BY sensor_id ORDER BY min(hour_start)) AS valid_to,
       nta_code, count(*) AS hours
FROM stays
GROUP BY sensor_id, nta_code, stay
