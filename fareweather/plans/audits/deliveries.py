"""Audits of source trip files for data quality issues that null checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.values import (
    sum_columns,
    all_of,
    any_of,
    finite_or_null,
    is_finite,
    sum_where,
)
from fareweather.operators.joins import materialize_lookup
from fareweather.operators.repeats import split_duplicate_candidates
from fareweather.plans import grain
from fareweather.plans.star.staging import stage_trips
from fareweather.sources.tables import SourceTables

VALIDATION_RULES = (
    "ends_before_start",
    "no_distance",
    "negative_total",
    "total_mismatch",
    "unknown_zone",
)
_AMOUNT_TOLERANCE = 0.005


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distance and amount columns per file month to help detect bad files.

    All statistics, including the exact distinct count, come from a single value histogram.
    """
    histogram = (
        SourceTables(spark, data_dir)
        .trips()
        .unpivot(
            "file_month",
            ["trip_distance", *schemas.AMOUNT_COLUMNS],
            "column_name",
            "value",
        )
        .groupBy("file_month", "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    frequency = F.col("rows")
    finite_value = finite_or_null("value")
    return histogram.groupBy("file_month", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        sum_where(F.isnull("value"), frequency).alias("nulls"),
        sum_where(~is_finite("value"), frequency).alias("non_finite"),
        sum_where(finite_value < 0, frequency).alias("negatives"),
        sum_where(finite_value == 0, frequency).alias("zeros"),
        F.count(finite_value).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.try_divide(
            F.sum(finite_value * frequency), sum_where(is_finite("value"), frequency)
        ).alias("mean_value"),
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within or across files, ignoring formatting differences.

    Only potential duplicates are parsed and compared in full.
    """
    time_cols = ("pu_date", "do_date")
    keys = (
        clock.unpadded(name) if name in time_cols else name
        for name in schemas.TRIP_FILE.names
    )
    _, candidates = split_duplicate_candidates(
        SourceTables(spark, data_dir).trips(), *keys
    )
    return (
        grain.filter_not_null(stage_trips(candidates), *time_cols)
        .groupBy(*schemas.TRIP_FILE.names)
        .agg(
            F.count("*").alias("copies"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
        .filter(F.col("copies") > 1)
    )


def voided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voids with and without a matching charge, per vendor.

    A void repeats a trip with its amounts negated, so the fact table counts a cancelled trip twice.
    Voids and charges are matched by their counts per trip key instead of by a row-level join.
    """
    total = F.col("total_amount")
    billed_trips = (
        SourceTables(spark, data_dir).trips().filter(finite_or_null(total) != 0)
    )
    matched_voids = F.least("voids", "charges")
    return (
        grain.filter_not_null(grain.with_trip_times(billed_trips), "pu_time", "do_time")
        .groupBy(
            "vendor_id",
            "pu_time",
            "do_time",
            *grain.ROUTE_KEY,
            F.abs(total).alias("amount"),
        )
        .agg(
            F.count_if(total < 0).alias("voids"), F.count_if(total > 0).alias("charges")
        )
        .filter(F.col("voids") > 0)
        .groupBy("vendor_id")
        .agg(
            F.sum(matched_voids).alias("cancelled_trips"),
            F.sum(matched_voids * F.col("amount")).alias("cancelled_amount"),
            F.sum(F.col("voids") - matched_voids).alias("unmatched_voids"),
            F.sum((F.col("voids") - matched_voids) * F.col("amount")).alias(
                "unmatched_amount"
            ),
        )
    )


def with_rule_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a violation flag per rule in ``VALIDATION_RULES``. ``trips`` must have parsed times."""
    known_ids = materialize_lookup(zones.select("location_id"))
    for zone_col in grain.ROUTE_KEY:
        zone_lookup = known_ids.withColumnRenamed("location_id", f"known_{zone_col}")
        trips = trips.join(
            zone_lookup, F.col(zone_col) == F.col(f"known_{zone_col}"), "left"
        )

    amount_diff = F.abs(sum_columns(schemas.CHARGE_COLUMNS) - F.col("total_amount"))
    violations = {
        "ends_before_start": F.col("do_time") < F.col("pu_time"),
        "no_distance": finite_or_null("trip_distance") <= 0,
        "negative_total": finite_or_null("total_amount") < 0,
        "total_mismatch": all_of(map(is_finite, schemas.AMOUNT_COLUMNS))
        & (amount_diff > _AMOUNT_TOLERANCE),
        "unknown_zone": any_of(
            F.isnotnull(zone_col) & F.isnull(f"known_{zone_col}")
            for zone_col in grain.ROUTE_KEY
        ),
    }
    return trips.withColumns(violations).drop(
        *(f"known_{zone_col}" for zone_col in grain.ROUTE_KEY)
    )


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that violate each validation rule, per file month and vendor."""
    tables = SourceTables(spark, data_dir)
    return (
        with_rule_violations(grain.with_trip_times(tables.trips()), tables.zones())
        .groupBy("file_month", "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            *(F.count_if(name).alias(name) for name in VALIDATION_RULES),
            F.count_if(any_of(map(F.col, VALIDATION_RULES))).alias("any_rule"),
        )
    )
