"""Crosswalk regions: the smallest areas that split neither a taxi zone nor a neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions.values import zero_if_null
from fareweather.operators.columns import union_all
from fareweather.operators.graph.components import connected_components
from fareweather.plans import grain
from fareweather.plans.star.builders import build_links_from_sources
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables


def crosswalk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge linked zones and neighbourhoods into regions, counting each trip and reading once."""
    tables = SourceTables(spark, data_dir)
    links = materialize(build_links_from_sources(tables))
    # Represent each neighbourhood by its lowest zone ID and connect its other zones to that node.
    anchors = links.groupBy("nta_code").agg(F.min("location_id").alias("anchor"))
    edges = (
        links.join(anchors, "nta_code")
        .select("location_id", "anchor")
        .toDF("src", "dst")
    )
    regions = connected_components(edges).toDF("location_id", "region_id")

    nta_regions = anchors.join(
        regions.withColumnRenamed("location_id", "anchor"), "anchor"
    )
    zones = grain.with_zone_pickups(regions, tables.trips())
    ntas = grain.with_nta_reading_counts(nta_regions, tables.readings())
    region_totals = (
        union_all([zones, ntas])
        .groupBy("region_id")
        .agg(
            F.count("location_id").alias("region_zones"),
            F.count("nta_code").alias("region_ntas"),
            zero_if_null(F.sum("pickups")).alias("region_pickups"),
            zero_if_null(F.sum("readings")).alias("region_readings"),
        )
    )
    return regions.join(region_totals, "region_id").select(
        "location_id", *region_totals.columns
    )
