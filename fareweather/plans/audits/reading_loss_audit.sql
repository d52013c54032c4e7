-- uses: parsed_readings, dim_location
WITH fates AS (
    SELECT nta_code, coalesce(zones, 0) AS zones, coalesce(matches, 0) AS matches,
           CASE WHEN hour_start IS NULL THEN 'bad_time'
                WHEN date_trunc('month', hour_start) <> DATE '2018-07-01' THEN 'outside_period'
                WHEN linked.matches IS NULL THEN 'unlinked'
                ELSE 'kept' END AS fate
    FROM parsed_readings
    LEFT JOIN (
        SELECT nta_code, count(DISTINCT location_id) AS zones, count(*) AS matches
        FROM dim_location
        GROUP BY nta_code
    ) AS linked USING (nta_code)
)
SELECT nta_code, count(*) AS readings, count(*) FILTER (fate = 'bad_time') AS bad_time,
       count(*) FILTER (fate = 'outside_period') AS outside_period,
       count(*) FILTER (fate = 'unlinked') AS unlinked, count(*) FILTER (fate = 'kept') AS kept,
       zones, kept * matches AS fact_rows, fact_rows - kept * zones AS surplus_rows
FROM fates
GROUP BY nta_code, zones, matches
