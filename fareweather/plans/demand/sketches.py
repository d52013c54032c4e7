"""Approximate aggregations using sketches whose size does not grow with the number of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.values import is_finite
from fareweather.plans import grain
from fareweather.sources.parquet import read_partitioned, write_partitioned
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.tables import SourceTables

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per day.
_HLL_LG_CONFIG_K = 14


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip totals per pickup zone."""
    estimates = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        SourceTables(spark, data_dir)
        .trips()
        .filter(is_finite("total_amount"))
        .groupBy("pu_location_id")
        .agg(F.count("*").alias("trips"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("estimates")
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the exact trip count and a HyperLogLog sketch of routes per pickup day."""
    return (
        grain.filter_valid_pickup_times(grain.filter_not_null(trips, *grain.ROUTE_KEY))
        .groupBy(clock.day_of("time_id").alias("day"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*grain.ROUTE_KEY), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
        .withColumn("month", clock.first_of_month("day"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to trips and estimated distinct routes by day, month and overall."""
    level = (
        F.when(F.grouping("month") == 1, "all")
        .when(F.grouping("day") == 1, "month")
        .otherwise("day")
    )
    return (
        sketches.rollup("month", "day")
        .agg(
            level.alias("level"),
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
        .select(
            "level", F.coalesce("day", "month").alias("period_start"), "trips", "routes"
        )
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily route sketches and estimate distinct routes per day, per month and overall."""
    sketches = build_daily_route_sketches(SourceTables(spark, data_dir).trips())
    path = f"{output or new_scratch_path(spark, 'marts')}/route_sketches"
    write_partitioned(sketches, path, ["month"])
    return estimate_distinct_routes(read_partitioned(spark, path, sketches.schema))


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, share_denominator: int = 500
) -> DataFrame:
    """Return the routes that account for at least ``1 / share_denominator`` of trips.

    Uses one counter per route, so the estimates are exact. Counters are merged in parallel,
    whereas frequent-items sketches would all be merged in a single task.
    """
    routes = grain.count_trips_by_route(SourceTables(spark, data_dir).trips())
    return (
        routes.withColumn("total_trips", routes.select(F.sum("trips")).scalar())
        .filter(F.col("trips") * share_denominator >= F.col("total_trips"))
        .withColumnRenamed("trips", "estimated_trips")
    )
