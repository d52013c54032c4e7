"""Analyst-facing SQL views and previews of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.operators.preview import preview
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans.star.builders import (
    StarSchema,
    StarConfig,
    build_star,
    build_star_from_sources,
)
from fareweather.plans.star.staging import InputFiles, RawInputs
from fareweather.plans.star.store import StarStore
from fareweather.sources.scratch import materialize, new_scratch_path
from fareweather.sources.tables import SourceTables

# location_id is not unique in locations, so deduplicate zones before joining to a fact table.
BOROUGH_WEEKDAY_SQL = """
WITH facts AS (
    SELECT pu_location_id AS location_id, pu_date_id AS time_id, count(*) AS trip_rows,
           0 AS temperature_rows, NULL AS temp_sum, 0 AS temp_count
    FROM trips
    GROUP BY pu_location_id, pu_date_id
    UNION ALL
    SELECT location_id, time_id, 0, count(*),
           sum(air_temp) FILTER (WHERE abs(air_temp) < double('inf')),
           count(air_temp) FILTER (WHERE abs(air_temp) < double('inf'))
    FROM temperatures
    GROUP BY location_id, time_id
)
SELECT boro_name, weekday, sum(trip_rows) AS trip_rows, sum(temperature_rows) AS temperature_rows,
       try_divide(sum(temp_sum), sum(temp_count)) AS avg_temp
FROM facts
JOIN (SELECT DISTINCT location_id, boro_name FROM locations) USING (location_id)
JOIN times USING (time_id)
GROUP BY boro_name, weekday
"""

OVERNIGHT_SQL = """
WITH days AS (SELECT time_id, make_date(year, month, day) AS day FROM times),
     spans AS (SELECT pu_date_id, do_date_id, count(*) AS trips FROM trips GROUP BY ALL)
SELECT pickup.day, sum(trips) AS trips,
       sum(if(dropoff.day <> pickup.day, trips, 0)) AS ending_on_another_day
FROM spans
JOIN days AS pickup ON pickup.time_id = pu_date_id
JOIN days AS dropoff ON dropoff.time_id = do_date_id
GROUP BY pickup.day
"""

# Aggregate the zone and weather lookups to one row per join key to avoid duplicating trips.
TRIP_WEATHER_SQL = """
WITH hours AS (
    SELECT time_id, make_timestamp_ntz(year, month, day, hour, 0, 0) AS hour_start FROM times
), zones AS (
    SELECT location_id, max(boro_name) AS boro_name FROM locations GROUP BY location_id
), weather AS (
    SELECT location_id, time_id, avg(air_temp) AS air_temp
    FROM temperatures
    WHERE abs(air_temp) < double('inf')
    GROUP BY location_id, time_id
)
SELECT pu_hour.hour_start AS pu_hour_start, do_hour.hour_start AS do_hour_start,
       pu_location_id, do_location_id, total_amount,
       pu_zone.boro_name AS pu_boro, do_zone.boro_name AS do_boro,
       pu_air.air_temp AS pu_temp, do_air.air_temp AS do_temp
FROM trips
JOIN hours AS pu_hour ON pu_hour.time_id = pu_date_id
JOIN hours AS do_hour ON do_hour.time_id = do_date_id
LEFT JOIN zones AS pu_zone ON pu_zone.location_id = pu_location_id
LEFT JOIN zones AS do_zone ON do_zone.location_id = do_location_id
LEFT JOIN weather AS pu_air ON pu_air.location_id = pu_location_id AND pu_air.time_id = pu_date_id
LEFT JOIN weather AS do_air ON do_air.location_id = do_location_id AND do_air.time_id = do_date_id
"""


def query_star(star: StarSchema, sql: str) -> DataFrame:
    """Register each table as a temporary view of the same name and run a SQL query."""
    for name, table in star._asdict().items():
        table.createOrReplaceTempView(name)
    return star.times.sparkSession.sql(sql)


def export_query_result(star: StarSchema, sql: str, output: str) -> DataFrame:
    """Overwrite the Parquet directory ``output`` with the full query result and read it back."""
    result = query_star(star, sql)
    result.write.parquet(output, mode="overwrite")
    return result.sparkSession.read.schema(result.schema).parquet(output)


def star_sql_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
    sql: str = TRIP_WEATHER_SQL,
) -> DataFrame:
    """Write the star schema and export a query, by default pickup and drop-off temperatures."""
    output = output or new_scratch_path(spark, "export")
    inputs = RawInputs.from_tables(SourceTables(spark, data_dir))
    store = StarStore(spark, output)
    star = build_star(inputs, StarConfig(period), keep=store.write)
    return export_query_result(star, sql, f"{output}/answer")


def star_sql_views(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Query all four tables for trip counts and temperatures per borough and weekday."""
    return query_star(
        build_star_from_sources(SourceTables(spark, data_dir), period),
        BOROUGH_WEEKDAY_SQL,
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Count trips that end on a different day, using ``times`` as a role-playing dimension."""
    return query_star(
        build_star_from_sources(SourceTables(spark, data_dir), period), OVERNIGHT_SQL
    )


def preview_tables(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Preview five arbitrary rows of each output table without computing the full fact tables."""

    def materialize_dimensions(name: str, table: DataFrame) -> DataFrame:
        return materialize(table) if name in ("times", "locations") else table

    inputs = RawInputs.from_tables(SourceTables(spark, data_dir))
    return preview(
        build_star(inputs, StarConfig(period), materialize_dimensions)._asdict()
    )


def preview_rows(
    spark: SparkSession, data_dir: str, repeatable: bool = False
) -> DataFrame:
    """Preview the first five rows of each staged input.

    ``repeatable`` orders rows by hash for a deterministic sample, which requires a full scan.
    """
    staged = RawInputs.from_tables(SourceTables(spark, data_dir)).staged()
    if repeatable:
        staged = {
            name: df.orderBy(F.xxhash64(*df.columns)) for name, df in staged.items()
        }
    return preview(staged)


def preview_files(spark: SparkSession, files: InputFiles) -> DataFrame:
    """Preview five staged rows of each input, read from the start of the source files."""
    preview_df = preview(RawInputs.from_files(spark, files).staged())
    return preview_df.withColumnRenamed("table_name", "input_name")


def preview_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five staged rows of each archived input without building the star schema."""
    return preview_files(spark, InputFiles.restored_from(SourceTables(spark, data_dir)))
