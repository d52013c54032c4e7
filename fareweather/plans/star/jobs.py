"""Jobs that build and write the star schema, in full or one table at a time.

Jobs write under ``output``, or a new scratch directory if none is given, and return results based
on the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.operators.checks import summary_aggregates, with_check_status
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star import builders
from fareweather.plans.star.builders import StarConfig
from fareweather.plans.star.hours import TimeDimension, build_times
from fareweather.plans.star.staging import InputFiles, RawInputs
from fareweather.plans.star.store import StarStore
from fareweather.sources.literal import table_from_rows
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.tables import SourceTables

_CONTROL_TOTALS = {"trips": "total_amount", "temperatures": "air_temp"}
_SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, missing_cells bigint, measure_sum double"
)
TRIP_HOUR_COLUMNS = {"pu_date_id": "pu_hour_start", "do_date_id": "do_hour_start"}


def expected_row_counts(period: Period) -> dict[str, int]:
    """Return the expected row counts for a complete star schema: one time row per hour."""
    return {"times": period.hours}


def build_from_files(
    files: InputFiles, store: StarStore, config: StarConfig
) -> DataFrame:
    """Read the input files, overwrite the four tables and validate the output.

    Returns each table's row count, missing cells, control total and whether it ``passed``. Metrics
    are collected during the write, so validation needs no extra table scan.
    """
    summary_rows = []

    def write_table(name: str, table: DataFrame) -> DataFrame:
        aggregates = summary_aggregates(table, _CONTROL_TOTALS.get(name))
        metrics = store.write_measured(name, table, aggregates)
        summary_rows.append((name, *map(metrics.get, aggregates)))
        return store.read(name)

    builders.build_star(
        RawInputs.from_files(store.spark, files), config, keep=write_table
    )
    report = table_from_rows(store.spark, summary_rows, _SUMMARY_SCHEMA)
    return with_check_status(report, expected_row_counts(config.period))


def _resolve_star_store(
    spark: SparkSession, output: str | None, by_route: bool = False
) -> StarStore:
    return StarStore(spark, output or new_scratch_path(spark, "star"), by_route)


def _write_time_dimension(
    tables: SourceTables, store: StarStore, period: Period
) -> TimeDimension:
    return TimeDimension(
        store.write("times", build_times(tables.readings(), period)), period.hours
    )


def star_build_from_files(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Build the full star schema from the archived files and report each table's check results."""
    files = InputFiles.restored_from(SourceTables(spark, data_dir))
    return build_from_files(
        files, _resolve_star_store(spark, output), StarConfig(period)
    )


def dim_time(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Build and write the time dimension: the hours of the period that have a reading."""
    return _write_time_dimension(
        SourceTables(spark, data_dir), _resolve_star_store(spark, output), period
    ).times


def dim_location(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the location dimension: zones matched to neighbourhoods by name."""
    locations = builders.build_locations_from_sources(SourceTables(spark, data_dir))
    return _resolve_star_store(spark, output).write("locations", locations)


def fact_trips(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
    by_route: bool = False,
) -> DataFrame:
    """Write the trips fact and time dimension; return the fact with hour timestamps."""
    tables = SourceTables(spark, data_dir)
    store = _resolve_star_store(spark, output, by_route)
    time_dim = _write_time_dimension(tables, store, period)
    trips = store.write("trips", builders.build_trips(tables.trips(), time_dim))
    return time_dim.resolve(trips, **TRIP_HOUR_COLUMNS)


def fact_temperatures(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Write the temperatures fact and time dimension; return the fact with hour timestamps."""
    tables = SourceTables(spark, data_dir)
    store = _resolve_star_store(spark, output)
    time_dim = _write_time_dimension(tables, store, period)
    fact = builders.build_temperatures(
        tables.readings(), time_dim, builders.build_locations_from_sources(tables)
    )
    return time_dim.resolve(store.write("temperatures", fact), time_id="hour_start")


def fact_trips_month_day_hour(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Build the trips fact ignoring the year, to reproduce tables keyed that way."""
    tables = SourceTables(spark, data_dir)
    config = StarConfig(period, year_blind=True)
    time_dim = builders.build_times_from_sources(tables, period)
    trips = builders.build_trips(tables.trips(), time_dim, config.blind_month)
    return time_dim.resolve(trips, **TRIP_HOUR_COLUMNS)


def fact_temperatures_month_day_hour(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Build the temperatures fact ignoring the year, to reproduce tables keyed that way."""
    tables = SourceTables(spark, data_dir)
    config = StarConfig(period, year_blind=True)
    time_dim = builders.build_times_from_sources(tables, period)
    locations = builders.build_locations_from_sources(tables)
    fact = builders.build_temperatures(
        tables.readings(), time_dim, locations, config.blind_month
    )
    return time_dim.resolve(fact, time_id="hour_start")


def write_trips_by_route(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Write the trips fact by pickup and drop-off zone; aggregate the stored rows per route."""
    trips = builders.build_trips_from_sources(SourceTables(spark, data_dir), period)
    stored_trips = _resolve_star_store(spark, output, by_route=True).write(
        "trips", trips
    )
    return stored_trips.groupBy(*grain.ROUTE_KEY).agg(
        F.count("*").alias("trips"), grain.revenue()
    )
