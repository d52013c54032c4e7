"""Cleanse trips and readings of the duplicates, voids and invalid values that audits report.

Most rows have no duplicate, void or other version, and are classified without a shuffle. The rest
are assigned a row ID, classified per group and joined back on that ID, so that a large group of
duplicates is aggregated to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.values import any_of, finite_or_null
from fareweather.operators.columns import union_all, explode_range
from fareweather.operators.joins import materialize_lookup
from fareweather.operators.repeats import split_duplicate_candidates
from fareweather.plans import grain
from fareweather.plans.audits.deliveries import VALIDATION_RULES, with_rule_violations
from fareweather.plans.loads.upsert import precedence_key
from fareweather.plans.sensors.health import find_peer_outliers, find_stuck_runs
from fareweather.sources.parquet import read_partitioned
from fareweather.sources.scratch import materialize, new_scratch_path
from fareweather.sources.tables import SourceTables

_OUTCOME_KEPT = "kept"
_SENSOR_HOUR_KEY = ["sensor_id", "time_id"]


def classify_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each trip's pickup ``day`` and the first matching ``outcome``.

    Outcomes are ``bad_time``, ``repeat``, ``implausible``, ``void``, ``cancelled`` and ``kept``.
    Each void cancels one charge with the same vendor, times, route and amount.
    """
    has_valid_times = F.isnotnull("minutes")
    total = finite_or_null("total_amount")
    is_implausible = any_of(
        F.col(rule) for rule in VALIDATION_RULES if rule != "negative_total"
    )
    reject_reason = F.when(is_implausible, "implausible").when(total < 0, "void")
    time_cols = ("pu_date", "do_date")
    unique_rows, candidates = split_duplicate_candidates(
        trips,
        "vendor_id",
        *map(clock.unpadded, time_cols),
        *grain.ROUTE_KEY,
        F.abs(total),
    )
    unique_rows = with_rule_violations(grain.with_trip_times(unique_rows), zones)
    unique_rows = unique_rows.withColumn(
        "outcome", F.when(has_valid_times, reject_reason.otherwise(_OUTCOME_KEPT))
    )

    indexed = _with_row_id(grain.with_trip_times(candidates))
    other_cols = [name for name in schemas.TRIP_FILE.names if name not in time_cols]
    deduplicated = (
        indexed.filter(has_valid_times)
        .groupBy("pu_time", "do_time", *other_cols)
        .agg(F.min("row").alias("row"))
    )
    valid_total = F.when(is_implausible, None).otherwise(total)
    match_window = Window.partitionBy(
        "vendor_id", "pu_time", "do_time", *grain.ROUTE_KEY, F.abs(total)
    )
    charge_rank = F.count_if(valid_total > 0).over(match_window.orderBy("row"))
    is_cancelled = (total > 0) & (
        charge_rank <= F.count_if(valid_total < 0).over(match_window)
    )
    outcome = reject_reason.when(is_cancelled, "cancelled").otherwise(_OUTCOME_KEPT)
    outcomes = with_rule_violations(deduplicated, zones).select(
        "row", outcome.alias("outcome")
    )
    return union_all([unique_rows, indexed.join(outcomes, "row", "left")]).select(
        *trips.columns,
        F.when(has_valid_times, F.col("pu_time").cast("date")).alias("day"),
        F.coalesce(
            "outcome", F.when(has_valid_times, "repeat").otherwise("bad_time")
        ).alias("outcome"),
    )


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add each reading's ``day`` and the first matching ``outcome``.

    Outcomes are ``rejected``, ``superseded``, ``no_temperature``, ``stuck``, ``outlier`` and
    ``kept``.
    """
    unique_rows, candidates = split_duplicate_candidates(
        readings, "sensor_id", clock.unpadded("date"), "hour"
    )
    indexed = _with_row_id(grain.with_reading_hour(candidates))
    has_valid_key = F.isnotnull("sensor_id") & F.isnotnull("time_id")
    latest_flag = F.lit(True).alias("wins")
    latest_ids = (
        indexed.filter(has_valid_key)
        .withColumn("air_temp", finite_or_null("air_temp"))
        .groupBy(*_SENSOR_HOUR_KEY)
        .agg(F.min(precedence_key().withField("row", F.col("row"))).alias("winner"))
        .select("winner.row", latest_flag)
    )
    flagged_dfs = [
        grain.with_reading_hour(unique_rows).select("*", latest_flag),
        indexed.join(latest_ids, "row", "left"),
    ]

    run_bounds = map(clock.hour_key, ("run_start", "run_end"))
    stuck_hours = explode_range(
        find_stuck_runs(readings), "time_id", *run_bounds
    ).withColumn("stuck", F.lit(True))
    outliers = find_peer_outliers(readings).withColumn(
        "time_id", clock.hour_key("hour_start")
    )
    fault_type = F.when(F.bool_or("stuck"), "stuck").otherwise("outlier").alias("fault")
    sensor_faults = materialize_lookup(
        union_all([stuck_hours, outliers]).groupBy(*_SENSOR_HOUR_KEY).agg(fault_type)
    )
    outcome = (
        F.when(~has_valid_key, "rejected")
        .when(F.isnull("wins"), "superseded")
        .when(F.isnull(finite_or_null("air_temp")), "no_temperature")
        .otherwise(F.coalesce("fault", F.lit(_OUTCOME_KEPT)))
    )
    day = F.when(has_valid_key, clock.day_of("time_id"))
    joined = union_all(flagged_dfs).join(sensor_faults, _SENSOR_HOUR_KEY, "left")
    return joined.select(*readings.columns, day.alias("day"), outcome.alias("outcome"))


def cleanse_trips_and_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean trips and readings, quarantine the rest, and return daily counts of both.

    ``<output>/trips`` and ``<output>/readings`` are overwritten. In each, ``verdict=kept`` can be
    read like the source table, and ``verdict=quarantined`` holds every other row with its outcome.
    """
    tables = SourceTables(spark, data_dir)
    output = output or new_scratch_path(spark, "cleansed")
    trips = _stored(classify_trips(tables.trips(), tables.zones()), f"{output}/trips")
    readings = _stored(classify_readings(tables.readings()), f"{output}/readings")
    summaries = _summarize_outcomes(
        trips, "trips", "total_amount"
    ), _summarize_outcomes(readings, "readings", "air_temp")
    return union_all(summaries)


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` ID, materialized so that it is stable across task retries."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def _stored(df: DataFrame, path: str) -> DataFrame:
    verdict = F.when(F.col("outcome") == _OUTCOME_KEPT, _OUTCOME_KEPT).otherwise(
        "quarantined"
    )
    df = df.withColumn("verdict", verdict)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="verdict")
    return read_partitioned(df.sparkSession, path, df.schema)


def _summarize_outcomes(df: DataFrame, source: str, measure_col: str) -> DataFrame:
    grouped = df.groupBy(F.lit(source).alias("source"), "day", "outcome")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.sum(finite_or_null(measure_col)).alias("measure_sum"),
    )
