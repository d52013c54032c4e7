-- uses: dim_time, dim_location, project_rename, fact_temperatures
WITH temperatures AS (
    SELECT * EXCLUDE (hour_start) FROM fact_temperatures
), filled AS (
    UNPIVOT (SELECT 'times' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_time)
    ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'locations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_location
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'trips' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM project_rename
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'temperatures' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM temperatures
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
), not_numbers AS (
    SELECT name, count(*) FILTER (isnan(value)) AS nans
    FROM (
        UNPIVOT project_rename
        ON trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount
    )
    GROUP BY name
    UNION ALL SELECT 'air_temp', count(*) FILTER (isnan(air_temp)) FROM temperatures
)
SELECT *, (sum("nulls" + nans) OVER (PARTITION BY table_name))::BIGINT AS table_missing
FROM (
    SELECT table_name, name AS column_name, row_count, row_count - value AS "nulls",
           coalesce(nans, 0) AS nans
    FROM filled LEFT JOIN not_numbers USING (name)
)
