"""Match quality and coverage audits for the name-based taxi zone to neighbourhood crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions.names import (
    NTA_DELIMITER,
    ZONE_DELIMITER,
    split_name,
    split_and_normalise_name,
)
from fareweather.functions.values import zero_if_null
from fareweather.operators.columns import stack_variants, union_all
from fareweather.operators.nearest_names import find_nearest_names
from fareweather.plans import grain
from fareweather.plans.star.builders import (
    build_links_from_sources,
    build_locations_from_sources,
)
from fareweather.plans.star.staging import parse_nta_rows
from fareweather.sources.literal import lookup_from_rows
from fareweather.sources.tables import SourceTables

MATCH_MODES = ("whole", "split", "same_borough", "normalised")


def _build_match_keys(areas: DataFrame, id_col: str, delimiter: str) -> DataFrame:
    """Build each area's join keys (``mode``, ``scope``, ``name``) for every match mode."""
    name_parts = split_name("nta_name", delimiter)
    global_scope = F.lit("")
    keys_by_mode = {
        "whole": (global_scope, F.array("nta_name")),
        "split": (global_scope, name_parts),
        "same_borough": (F.col("boro_name"), name_parts),
        "normalised": (
            global_scope,
            split_and_normalise_name("nta_name", ZONE_DELIMITER, NTA_DELIMITER),
        ),
    }
    variants = (
        {"mode": F.lit(mode), "scope": scope, "names": names}
        for mode, (scope, names) in keys_by_mode.items()
    )
    return areas.select(id_col, stack_variants(*variants)).select(
        id_col, "mode", "scope", F.explode("names").alias("name")
    )


def crosswalk_match_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four name-matching modes by their match, link, zone and pickup counts.

    The modes are whole names, split names as in the location dimension, split names within one
    borough, and names normalised for case, surrounding spaces and either delimiter.
    """
    tables = SourceTables(spark, data_dir)
    zones = _build_match_keys(tables.zones(), "location_id", ZONE_DELIMITER)
    ntas = _build_match_keys(
        parse_nta_rows(tables.nta_documents()), "nta_code", NTA_DELIMITER
    )
    match_counts = (
        zones.join(ntas, ["mode", "scope", "name"])
        .groupBy("mode", "location_id")
        .agg(F.count("*").alias("matches"), F.count_distinct("nta_code").alias("links"))
        .transform(grain.with_zone_pickups, tables.trips())
    )
    all_modes = lookup_from_rows(
        spark, [(mode,) for mode in MATCH_MODES], "mode string"
    )
    return (
        union_all([match_counts, all_modes])
        .groupBy("mode")
        .agg(
            zero_if_null(F.sum("matches")).alias("matches"),
            zero_if_null(F.sum("links")).alias("links"),
            F.count("location_id").alias("zones"),
            zero_if_null(F.sum("pickups")).alias("pickups"),
        )
    )


def crosswalk_name_suggestions(
    spark: SparkSession, data_dir: str, num_suggestions: int = 3
) -> DataFrame:
    """Suggest neighbourhoods by edit distance for each unmatched zone, with its pickup count."""
    tables = SourceTables(spark, data_dir)
    unmatched = tables.zones().join(
        build_locations_from_sources(tables), "location_id", "anti"
    )
    zone_names = F.explode(
        split_and_normalise_name("nta_name", ZONE_DELIMITER, NTA_DELIMITER)
    )
    ntas = grain.filter_not_null(parse_nta_rows(tables.nta_documents()), "nta_code")
    nta_names = F.explode(split_and_normalise_name("nta_name", NTA_DELIMITER))
    nearest = find_nearest_names(
        unmatched.select(
            F.col("location_id").alias("seeker"), zone_names.alias("name")
        ),
        ntas.select(F.col("nta_code").alias("candidate"), nta_names.alias("name")),
        num_suggestions,
    )
    return (
        nearest.withColumnsRenamed({"seeker": "location_id", "candidate": "nta_code"})
        .select("location_id", "rank", "nta_code", "distance")
        .transform(grain.with_zone_pickups, tables.trips())
    )


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each zone's trips can be joined to temperature readings, and if not, why."""
    tables = SourceTables(spark, data_dir)
    links = build_links_from_sources(tables)
    endpoints = grain.unpivot_trip_endpoints(tables.trips(), "location_id")
    trip_counts = endpoints.groupBy("location_id").agg(*grain.pickup_dropoff_aggs())
    sensor_counts = (
        tables.readings()
        .groupBy("nta_code", "sensor_id")
        .agg(F.count("*").alias("readings"))
        .join(links, "nta_code")
        .groupBy("location_id")
        .agg(
            F.count_distinct("sensor_id").alias("sensors"),
            F.sum("readings").alias("readings"),
        )
    )
    known_zones = tables.zones().select("location_id", F.lit(1).alias("listed"))
    linked_zones = links.select("location_id", F.lit(1).alias("ntas"))
    count_cols = ("pickups", "dropoffs", "ntas", "sensors", "readings")
    status = (
        F.when(F.col("listed") == 0, "unknown_id")
        .when(F.col("ntas") == 0, "unlinked")
        .when(F.col("readings") == 0, "no_readings")
        .otherwise("covered")
    )
    return (
        grain.filter_not_null(
            union_all([trip_counts, sensor_counts, known_zones, linked_zones]),
            "location_id",
        )
        .groupBy("location_id")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in ("listed", *count_cols))
        )
        .select("location_id", status.alias("status"), *count_cols)
    )
