"""Refresh the location dimension from a new snapshot of the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.plans import grain
from fareweather.plans.star.builders import (
    build_locations,
    build_locations_from_sources,
)
from fareweather.plans.star.staging import parse_nta_rows
from fareweather.plans.star.store import StarStore
from fareweather.sources.delimited import split_lines, cast_cells
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.scratch import materialize, new_scratch_path
from fareweather.sources.tables import SourceTables

_LOCATION_KEY = ["location_id", "nta_code", "nta_name"]


def parse_zone_snapshot(lines: DataFrame) -> DataFrame:
    """Parse the zone lookup's numbered CSV lines, keeping the last line per ``location_id``."""
    zones = split_lines(lines, schemas.ZONE_FILE).select(
        "file_name", "line_no", *cast_cells(schemas.ZONE_FILE)
    )
    last_record = F.max_by(
        F.struct(*schemas.ZONE_FILE.names), F.struct("file_name", "line_no")
    )
    valid_zones = grain.filter_not_null(zones, "location_id")
    return (
        valid_zones.groupBy("location_id")
        .agg(last_record.alias("zone"))
        .select("zone.*")
    )


def diff_locations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct zone-NTA pairs from both versions, with ``change`` and latest attributes."""

    def pack_attributes(locations: DataFrame, alias: str) -> DataFrame:
        attributes = F.struct("boro_name", "service_zone").alias(alias)
        return (
            grain.filter_not_null(locations, "nta_code")
            .select(*_LOCATION_KEY, attributes)
            .distinct()
        )

    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_attributes(old, "old")
        .join(pack_attributes(new, "new"), _LOCATION_KEY, "full")
        .withColumn("latest", F.coalesce("new", "old"))
        .select(*_LOCATION_KEY, "latest.*", change_type.alias("change"))
    )


def refresh_locations(store: StarStore, zones: DataFrame, ntas: DataFrame) -> DataFrame:
    """Apply a new zone snapshot to the stored dimension, and return the changes.

    If the refresh is interrupted at any point, readers see either the old dimension or the new one.
    """
    changes = materialize(
        diff_locations(store.read("locations"), build_locations(zones, ntas))
    )
    remaining = changes.filter(F.col("change") != "deleted")
    store.replace("locations", remaining.select(*schemas.LOCATIONS.names))
    return changes


def locations_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the archived zone lookup snapshot into the stored dimension, and return the changes."""
    tables = SourceTables(spark, data_dir)
    store = StarStore(spark, output or new_scratch_path(spark, "star"))
    if not HadoopFolder(spark, store.path).has("locations"):
        store.write("locations", build_locations_from_sources(tables))
    zones = parse_zone_snapshot(tables.zone_lines())
    return refresh_locations(store, zones, parse_nta_rows(tables.nta_documents()))
