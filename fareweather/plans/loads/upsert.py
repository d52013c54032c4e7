"""Upsert readings, keeping one current row per sensor and hour across resends and corrections."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.values import sum_columns, finite_or_null
from fareweather.plans import grain
from fareweather.sources.scratch import (
    materialize_with_metrics,
    release,
    new_scratch_path,
)
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import MergeTable

_READINGS_SCHEMA = """
    sensor_id string, hour_start timestamp_ntz, air_temp double, nta_code string,
    delivered_at timestamp_ntz, first_delivered_at timestamp_ntz
"""


def precedence_key() -> Column:
    """Return a struct sort key that is lowest for the version of a reading to keep.

    Versions are ordered by latest delivery, then highest temperature, then smallest neighbourhood
    code, with nulls last.
    """
    return F.struct(
        (clock.epoch() - F.col("delivered_at")).alias("age"),
        F.coalesce(-F.col("air_temp"), F.lit(math.inf)).alias("coolness"),
        F.isnull("nta_code").alias("placeless"),
        "nta_code",
        "air_temp",
        "delivered_at",
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest version per sensor and hour. This is idempotent and order-independent."""
    latest = F.min(precedence_key())
    return readings.groupBy("sensor_id", "hour_start").agg(
        *(
            latest[name].alias(name)
            for name in ("air_temp", "nta_code", "delivered_at")
        ),
        F.min("first_delivered_at").alias("first_delivered_at"),
    )


class CurrentReadingsTable:
    """Current readings, partitioned by week so that a batch rewrites only the affected weeks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        week = clock.week_of(clock.hour_key("hour_start"))
        self._table = MergeTable(
            spark, f"{path}/readings", StructType.fromDDL(_READINGS_SCHEMA), week
        )

    def merge(self, readings: DataFrame, batch_id: str) -> None:
        """Upsert a batch of readings, quarantining those without a sensor ID or a valid hour.

        ``batch_id`` names the quarantine partition, so replaying a batch adds no duplicates there.
        The readings are scanned once.
        """
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(
                f"a batch name may hold only letters, digits, - and _, not {batch_id!r}"
            )
        has_valid_key = F.isnotnull("sensor_id") & F.isnotnull("time_id")
        keyed, metrics = materialize_with_metrics(
            grain.with_reading_hour(readings),
            weeks=F.collect_set(
                F.when(has_valid_key, clock.week_of("time_id").cast("string"))
            ),
        )
        rejected = keyed.filter(~has_valid_key).select(
            *schemas.DELIVERED_READINGS.names
        )
        rejected.write.parquet(
            f"{self._path}/quarantine/batch={batch_id}", mode="overwrite"
        )
        updates = keyed.filter(has_valid_key).select(
            "sensor_id",
            grain.hour_start(),
            finite_or_null("air_temp").alias("air_temp"),
            "nta_code",
            "delivered_at",
            F.col("delivered_at").alias("first_delivered_at"),
        )
        weeks = metrics["weeks"]
        self._table.replace(
            weeks, deduplicate_readings(self._table.read(weeks).unionByName(updates))
        )
        release(keyed)

    def read(self) -> DataFrame:
        return self._table.read()


def readings_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Split the readings by delivery time into similarly sized batches, and upsert each in turn."""
    readings = SourceTables(spark, data_dir).readings()
    table = CurrentReadingsTable(spark, output or new_scratch_path(spark, "readings"))
    probabilities = [i / batches for i in range(1, batches)]
    hours = readings.select(clock.hour_key("delivered_at").alias("hour"))
    cutoffs = [
        clock.hour_start(F.lit(int(cutoff)))
        for cutoff in hours.approxQuantile("hour", probabilities, 0.01)
    ]
    batch_id_expr = sum_columns(
        [
            F.lit(0),
            *((F.col("delivered_at") >= cutoff).cast("int") for cutoff in cutoffs),
        ]
    )
    for batch_id in range(len(cutoffs) + 1):
        table.merge(readings.filter(batch_id_expr == batch_id), str(batch_id))
    return table.read()
