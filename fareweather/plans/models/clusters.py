"""Cluster zones by their distribution of pickups over the hours of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.values import sum_where
from fareweather.operators.clustering import k_means
from fareweather.plans import grain
from fareweather.sources.tables import SourceTables

_HOURS_PER_DAY = 24


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_pickups: int = 24
) -> DataFrame:
    """Cluster zones by hourly demand profile with k-means, e.g. into morning, evening and night."""
    hour = clock.hour_of_day("time_id")
    total_pickups = F.sum("pickups")
    hourly_shares = (
        sum_where(F.col("hour") == h, "pickups") / total_pickups
        for h in range(_HOURS_PER_DAY)
    )
    profiles = (
        grain.zone_hour_pickups(SourceTables(spark, data_dir).trips())
        .withColumn("hour", hour)
        .groupBy("location_id")
        .agg(total_pickups.alias("pickups"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("pickups") >= min_pickups)
    )
    return k_means(profiles, "location_id", "profile", _HOURS_PER_DAY, clusters).select(
        "location_id", "pickups", F.col("cluster").alias("cluster_id"), "distance"
    )
