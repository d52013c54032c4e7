"""Passenger flow graph analyses. Trips are read once and aggregated to one edge per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather.operators import ranks
from fareweather.operators.columns import stack_variants
from fareweather.operators.graph.communities import communities
from fareweather.operators.graph.pagerank import pagerank
from fareweather.operators.graph.paths import shortest_paths
from fareweather.plans import grain
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables


def _build_flow_edges(tables: SourceTables) -> DataFrame:
    return grain.count_trips_by_route(tables.trips()).toDF("src", "dst", "weight")


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's trip-weighted PageRank, along with its pickup and drop-off counts."""
    edges = materialize(_build_flow_edges(SourceTables(spark, data_dir)))
    endpoints = stack_variants(
        {"node": "src", "pickups": "weight", "dropoffs": F.lit(0)},
        {"node": "dst", "pickups": F.lit(0), "dropoffs": "weight"},
    )
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
        .join(pagerank(edges, damping), "node")
        .withColumnRenamed("node", "location_id")
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between zones as shortest paths weighted by median route duration."""
    trips = SourceTables(spark, data_dir).trips()
    duration_counts = (
        grain.with_trip_times(
            trips.filter(F.col("pu_location_id") != F.col("do_location_id"))
        )
        .filter(F.col("pu_time") < F.col("do_time"))
        .groupBy(*grain.ROUTE_KEY, "minutes")
        .count()
    )
    edges = materialize(
        ranks.with_running_total(duration_counts, grain.ROUTE_KEY, "minutes", "count")
        .groupBy(*grain.ROUTE_KEY)
        .agg(ranks.lower_median("minutes"))
        .toDF("src", "dst", "length")
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("length", "direct"), ["src", "dst"], "left")
        .toDF("from_location_id", "to_location_id", "minutes", "legs", "direct_minutes")
    )


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities with modularity at least as high as grouping by borough."""
    tables = SourceTables(spark, data_dir)
    min_zone_id = F.min("location_id").over(Window.partitionBy("boro_name"))
    borough_communities = (
        tables.zones().select("location_id", min_zone_id).toDF("node", "community")
    )
    edges = _build_flow_edges(tables).filter(F.col("src") != F.col("dst"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            borough_communities.select(F.col("node").alias(endpoint)), endpoint
        )
    return communities(edges, borough_communities).toDF(
        "location_id", "trips", "community_id", "modularity"
    )
