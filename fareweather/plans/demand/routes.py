"""Trip volumes and travel times between pairs of zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather.functions.values import finite_or_null
from fareweather.operators import ranks
from fareweather.plans import grain
from fareweather.sources.tables import SourceTables


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with volumes, distances and travel time percentiles.

    Durations are whole minutes, so a histogram gives exact percentiles of even the busiest route
    without sorting its trips.
    """
    trips = grain.filter_not_null(
        SourceTables(spark, data_dir).trips(), *grain.ROUTE_KEY
    )
    distance = finite_or_null("trip_distance")
    histogram = (
        grain.with_trip_times(trips)
        .withColumn(
            "minutes", F.when(F.col("pu_time") <= F.col("do_time"), F.col("minutes"))
        )
        .groupBy(*grain.ROUTE_KEY, "minutes")
        .agg(
            F.count("*").alias("trips"),
            F.count("minutes").alias("timed"),
            F.sum(distance).alias("miles"),
            F.count(distance).alias("measured"),
        )
    )
    return (
        ranks.with_running_total(histogram, grain.ROUTE_KEY, "minutes", "timed")
        .groupBy(*grain.ROUTE_KEY)
        .agg(
            F.sum("trips").alias("trips"),
            F.try_divide(F.sum("miles"), F.sum("measured")).alias("avg_distance"),
            F.sum("timed").alias("timed_trips"),
            ranks.lower_median("minutes").alias("median_minutes"),
            ranks.value_at("minutes", lambda count: 9 * count / 10).alias(
                "p90_minutes"
            ),
        )
    )


def top_destinations_per_zone(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each pickup zone's ``top_n`` destinations by trip count, with their trip share."""
    tables = SourceTables(spark, data_dir)
    origin_window = Window.partitionBy("pu_location_id")
    routes = (
        grain.count_trips_by_route(tables.trips())
        .withColumns(
            {
                "rank": F.row_number().over(
                    origin_window.orderBy(F.desc("trips"), "do_location_id")
                ),
                "share": F.col("trips") / F.sum("trips").over(origin_window),
            }
        )
        .filter(F.col("rank") <= top_n)
    )
    for prefix in ("pu", "do"):
        zone_names = tables.zones().select(
            F.col("location_id").alias(f"{prefix}_location_id"),
            F.col("nta_name").alias(f"{prefix}_name"),
        )
        routes = routes.join(zone_names, f"{prefix}_location_id", "left")
    return routes.select(
        "pu_location_id",
        "rank",
        "do_location_id",
        "pu_name",
        "do_name",
        "trips",
        "share",
    )
