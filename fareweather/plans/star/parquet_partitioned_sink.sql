-- uses: dim_time, dim_location, fact_trips, fact_temperatures
SELECT *, count(*) AS row_count
FROM (
    SELECT 'times' AS table_name, 'weekday' AS partition_column, weekday::TEXT AS partition_value
    FROM dim_time
    UNION ALL SELECT 'locations', 'service_zone', service_zone FROM dim_location
    UNION ALL SELECT 'trips', 'pu_location_id', pu_location_id::TEXT FROM fact_trips
    UNION ALL SELECT 'temperatures', 'location_id', location_id::TEXT FROM fact_temperatures
)
GROUP BY ALL
