"""Individual steps of the star schema build, each run in isolation on a full input.

Use these to debug an output table by inspecting the result of a single parse, split or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.names import ZONE_DELIMITER, split_name
from fareweather.operators.columns import union_all
from fareweather.operators.joins import materialize_lookup
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star import builders, staging
from fareweather.plans.star.hours import build_times
from fareweather.plans.star.store import PARTITION_COLUMN, StarStore
from fareweather.sources.json_rows import explode_data_rows, field_at
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.tables import SourceTables


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the temperature CSV files with their declared schema, leaving dates unparsed."""
    lines = SourceTables(spark, data_dir).reading_lines()
    return staging.read_archived_csv(lines, schemas.READING_FILE)


def json_rows_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data rows of each neighbourhood file with their field count and NTA code."""
    return explode_data_rows(SourceTables(spark, data_dir).nta_documents()).select(
        "file_name",
        "row_index",
        F.array_size("row").alias("fields"),
        field_at("row", schemas.NTA_POSITIONS["nta_code"]).alias("nta_code"),
    )


def array_position_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the borough, code and unsplit name from each neighbourhood row by position."""
    return staging.parse_nta_rows(SourceTables(spark, data_dir).nta_documents())


def split_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone name and return the part count and the first and last parts."""
    zones = SourceTables(spark, data_dir).zones()
    name_parts = split_name("nta_name", ZONE_DELIMITER)
    return zones.select(
        "location_id",
        "nta_name",
        F.array_size(name_parts).alias("pieces"),
        F.element_at(name_parts, 1).alias("first_piece"),
        F.element_at(name_parts, -1).alias("last_piece"),
    )


def explode_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each taxi zone into one row per name."""
    return staging.stage_zones(SourceTables(spark, data_dir).zones())


def explode_nta_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each neighbourhood into one row per name."""
    return staging.stage_ntas(array_position_get(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw reading date with its parsed value and row count."""
    by_raw_date = (
        SourceTables(spark, data_dir)
        .readings()
        .groupBy(F.col("date").alias("spelling"))
    )
    date_counts = by_raw_date.agg(F.count("*").alias("readings"))
    return date_counts.select(
        "spelling", clock.parse_day("spelling").alias("day"), "readings"
    )


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's raw and parsed timestamps and its duration in minutes."""
    trips = grain.with_trip_times(SourceTables(spark, data_dir).trips())
    return trips.select("pu_date", "pu_time", "do_date", "do_time", "minutes")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source trips by parsing timestamps and deriving calendar fields."""
    return staging.stage_trips(SourceTables(spark, data_dir).trips())


def filter_period(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Filter the staged readings to dates within the period."""
    readings = staging.stage_readings(SourceTables(spark, data_dir).readings())
    return readings.filter(period.holds(clock.hour_key("date")))


def _count_pickups_by(spark: SparkSession, data_dir: str, date_part: str) -> DataFrame:
    partial_aggs = [F.count("*").alias("pickups"), grain.revenue()]
    return (
        grain.aggregate_trips_by_hour(
            SourceTables(spark, data_dir).trips(), [], partial_aggs
        )
        .groupBy(clock.calendar_parts("time_id")[date_part].alias(date_part))
        .agg(F.sum("pickups").alias("pickups"), F.sum("revenue").alias("revenue"))
    )


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per year to reveal taximeters with incorrect clocks."""
    return _count_pickups_by(spark, data_dir, "year")


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per month of the year."""
    return _count_pickups_by(spark, data_dir, "month")


def date_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per day of the month."""
    return _count_pickups_by(spark, data_dir, "day")


def date_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per day of the week (1 = Sunday)."""
    return _count_pickups_by(spark, data_dir, "weekday")


def date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per hour of the day."""
    return _count_pickups_by(spark, data_dir, "hour")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's surrogate time key, or null if its date or hour is invalid."""
    readings = grain.with_reading_hour(SourceTables(spark, data_dir).readings())
    return readings.select("sensor_id", "date", "hour", "time_id")


def distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every hour that has a reading, in any month, with its calendar fields."""
    return build_times(SourceTables(spark, data_dir).readings(), None)


def join_pickup_time(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Add the pickup time key to trips, dropping those with no match in the time dimension."""
    tables = SourceTables(spark, data_dir)
    keyed_trips = builders.build_times_from_sources(tables, period).key_trips(
        tables.trips(), "pu_date"
    )
    return keyed_trips.select("pu_date", "pu_date_id", "do_date", *grain.ROUTE_KEY)


def join_dropoff_time(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Add the drop-off time key to trips, dropping those with no match in the time dimension."""
    tables = SourceTables(spark, data_dir)
    keyed_trips = builders.build_times_from_sources(tables, period).key_trips(
        tables.trips(), "do_date"
    )
    return keyed_trips.select("pu_date", "do_date", "do_date_id", *grain.ROUTE_KEY)


def join_reading_time(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Add the time key to readings, dropping those with no match in the time dimension."""
    tables = SourceTables(spark, data_dir)
    keyed_readings = builders.build_times_from_sources(tables, period).key_readings(
        tables.readings()
    )
    return keyed_readings.select("sensor_id", "date", "hour", "time_id", "air_temp")


def join_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join zones to neighbourhoods on name, including both boroughs to reveal false matches."""
    tables = SourceTables(spark, data_dir)
    zones = staging.stage_zones(tables.zones()).withColumnRenamed(
        "boro_name", "zone_boro_name"
    )
    ntas = staging.stage_ntas(staging.parse_nta_rows(tables.nta_documents()))
    return zones.join(
        ntas.withColumnRenamed("boro_name", "nta_boro_name"), "nta_name"
    ).select("nta_name", "location_id", "zone_boro_name", "nta_code", "nta_boro_name")


def join_reading_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to the location dimension on NTA code, fanning out to one row per match."""
    tables = SourceTables(spark, data_dir)
    locations = builders.build_locations_from_sources(tables).select(
        "nta_code", "nta_name", "location_id"
    )
    joined = tables.readings().join(materialize_lookup(locations), "nta_code")
    return joined.select("sensor_id", "date", "hour", "air_temp", *locations.columns)


def project_rename(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Project the keyed trips to the fact table's columns without writing them."""
    return builders.build_trips_from_sources(SourceTables(spark, data_dir), period)


def parquet_partitioned_sink(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Write all four tables and return row counts per partition to show data skew."""
    store = StarStore(spark, output or new_scratch_path(spark, "star"))
    inputs = staging.RawInputs.from_tables(SourceTables(spark, data_dir))
    star = builders.build_star(inputs, builders.StarConfig(period), keep=store.write)
    return union_all(
        table.groupBy(
            F.lit(name).alias("table_name"),
            F.lit(PARTITION_COLUMN[name]).alias("partition_column"),
            F.col(PARTITION_COLUMN[name]).cast("string").alias("partition_value"),
        ).agg(F.count("*").alias("row_count"))
        for name, table in star._asdict().items()
    )
