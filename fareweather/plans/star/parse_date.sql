-- uses: parsed_readings
SELECT date AS spelling, midnight::DATE AS day, count(*) AS readings
FROM parsed_readings
GROUP BY ALL
