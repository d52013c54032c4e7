"""Trip counts and revenue by location and payment type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions.values import finite_or_null
from fareweather.operators.columns import union_all
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star.builders import build_trips_from_sources
from fareweather.sources.literal import lookup_from_rows
from fareweather.sources.tables import SourceTables

# Payment type codes recorded by the taximeter.
PAYMENT_LABELS = ((1, "card"), (2, "cash"), (3, "no_charge"), (4, "dispute"))

_MONEY_SUMS = {
    "fares": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "revenue": "total_amount",
}


def revenue_rollup(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Roll up the fact table's trips and revenue by pickup zone, borough and grand total."""
    tables = SourceTables(spark, data_dir)
    boroughs = tables.zones().select(
        F.col("location_id").alias("pu_location_id"), "boro_name"
    )
    zone_totals = (
        build_trips_from_sources(tables, period)
        .groupBy("pu_location_id")
        .agg(
            F.count("*").alias("trips"),
            *(
                F.sum(finite_or_null(amount_col)).alias(name)
                for name, amount_col in _MONEY_SUMS.items()
            ),
        )
        .join(boroughs, "pu_location_id", "left")
    )
    # A rollup of empty input has no grand total, so always add a placeholder row with zero trips.
    placeholder_row = spark.range(1).select(F.lit(0).alias("trips"))
    level = (
        F.when(F.grouping("boro_name") == 1, "all")
        .when(F.grouping("pu_location_id") == 1, "borough")
        .otherwise("zone")
    )
    measures = ["trips", *_MONEY_SUMS]
    return (
        union_all([zone_totals, placeholder_row])
        .rollup("boro_name", "pu_location_id")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .filter((F.col("trips") > 0) | (F.col("level") == "all"))
        .select("level", "boro_name", "pu_location_id", *measures)
    )


def with_payment_label(df: DataFrame, labels: Iterable[tuple[int, str]]) -> DataFrame:
    """Add the ``label`` of each row's payment type, defaulting to ``unknown``."""
    lookup = lookup_from_rows(df.sparkSession, labels, "payment_type int, label string")
    return df.join(lookup, "payment_type", "left").fillna({"label": "unknown"})


def payment_mix_labelled(
    spark: SparkSession,
    data_dir: str,
    labels: Iterable[tuple[int, str]] = PAYMENT_LABELS,
) -> DataFrame:
    """Report trip count, trip share, revenue and tips per labelled payment type."""
    trips = SourceTables(spark, data_dir).trips()
    payment_totals = trips.groupBy("payment_type").agg(
        F.count("*").alias("trips"),
        grain.revenue(),
        F.sum(finite_or_null("tip_amount")).alias("tips"),
    )
    share = F.col("trips") / trips.select(F.count("*")).scalar()
    return with_payment_label(payment_totals, labels).select(
        "payment_type", "label", "trips", share.alias("trip_share"), "revenue", "tips"
    )


def rows_to_table(
    spark: SparkSession,
    data_dir: str,
    labels: Iterable[tuple[int, str]] = PAYMENT_LABELS,
) -> DataFrame:
    """Label each trip's payment type using a lookup table built from ``labels``."""
    labelled_trips = with_payment_label(SourceTables(spark, data_dir).trips(), labels)
    return labelled_trips.select(
        "file_month", "vendor_id", "payment_type", "label", "total_amount"
    )
