"""Validation of each sensor's reported neighbourhood against its coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions.values import finite_or_null
from fareweather.operators.polygons import find_covering_polygons
from fareweather.plans import grain
from fareweather.plans.star.staging import parse_nta_rows
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables

_NTA_FIELD_POSITIONS = {
    "name": schemas.NTA_POSITIONS["nta_code"],
    "outline": schemas.NTA_OUTLINE_POSITION,
}


def sensor_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and correct each reading's neighbourhood code with a point-in-polygon lookup.

    A reading is ``confirmed`` if its reported code's polygon covers it, or ``relocated`` to the
    lowest matching code if only other polygons do. The rest are ``outside`` or ``no_position``.
    Readings are pre-aggregated by position so that each position is looked up once.
    """
    tables = SourceTables(spark, data_dir)
    polygons = grain.filter_not_null(
        parse_nta_rows(tables.nta_documents(), _NTA_FIELD_POSITIONS),
        *_NTA_FIELD_POSITIONS,
    )
    coordinates = finite_or_null("longitude").alias("x"), finite_or_null(
        "latitude"
    ).alias("y")
    points = materialize(
        tables.readings().groupBy("sensor_id", "nta_code", *coordinates).count()
    )
    matches = find_covering_polygons(grain.filter_not_null(points, "x", "y"), polygons)
    is_confirmed = F.array_contains("names", F.col("nta_code"))
    status = (
        F.when(F.isnull("x") | F.isnull("y"), "no_position")
        .when(F.isnull("names"), "outside")
        .when(is_confirmed, "confirmed")
        .otherwise("relocated")
    )
    located_code = F.when(is_confirmed, F.col("nta_code")).otherwise(F.get("names", 0))
    return (
        points.join(matches, ["x", "y"], "left")
        .groupBy(
            "sensor_id",
            "nta_code",
            status.alias("status"),
            located_code.alias("located_code"),
        )
        .agg(F.sum("count").alias("readings"))
    )
