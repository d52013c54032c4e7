"""Load monthly trip deliveries into a table partitioned by pickup month."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fareweather import schemas
from fareweather.functions import clock
from fareweather.operators.columns import union_all, with_computed
from fareweather.plans import grain
from fareweather.sources.literal import empty_table
from fareweather.sources.parquet import read_partitioned, write_partitioned
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import ManifestLog

# Rejected rows keep their raw timestamp strings in separate columns.
_RAW_TIME_COLUMNS = {"pu_date": "pu_text", "do_date": "do_text"}
_PARSED_TIME_FIELDS = {
    name: StructField(name, TimestampNTZType()) for name in _RAW_TIME_COLUMNS
}
_STORED_SCHEMA = StructType(
    [
        *(
            _PARSED_TIME_FIELDS.get(field.name, field)
            for field in schemas.DELIVERED_TRIPS
        ),
        *(
            StructField(name, StringType())
            for name in (*_RAW_TIME_COLUMNS.values(), "verdict")
        ),
        StructField("pickup_month", DateType()),
    ]
)


@dataclass(frozen=True)
class TripDeliveryTable:
    """Trips stored per delivery, partitioned by ``verdict`` and ``pickup_month``.

    Each delivery has its own folder, so late-arriving rows are added to earlier pickup months
    without rewriting them. A reload writes a new folder that atomically replaces the old one.
    """

    spark: SparkSession
    path: str

    def load(self, delivery: DataFrame, file_month: date) -> None:
        """Write a delivery in one pass. Rows without a valid pickup time are quarantined."""
        is_valid = F.isnotnull("pu_time")
        parsed = with_computed(
            delivery, pu_time=clock.parse_minute("pu_date")
        ).withColumns(
            {
                **{
                    raw_col: F.when(~is_valid, F.col(time_col))
                    for time_col, raw_col in _RAW_TIME_COLUMNS.items()
                },
                "pu_date": F.col("pu_time"),
                "do_date": clock.parse_minute("do_date"),
                "file_month": F.lit(file_month),
                "verdict": F.when(is_valid, "accepted").otherwise("quarantined"),
                "pickup_month": clock.first_of_month("pu_time"),
            }
        )
        manifest_log = ManifestLog(self.spark, self.path)
        base = manifest_log.current()
        folder = manifest_log.new_folder()
        partition_cols = ["verdict", "pickup_month"]
        write_partitioned(
            parsed.select(*_STORED_SCHEMA.names),
            manifest_log.path(folder),
            partition_cols,
        )
        manifest_log.commit(base, base.folders | {str(file_month): folder})

    def trips(self) -> DataFrame:
        """Return the accepted trips from all deliveries, with parsed timestamps."""
        accepted = self._stored().filter(F.col("verdict") == "accepted")
        return accepted.select(*schemas.DELIVERED_TRIPS.names, "pickup_month")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows from all deliveries, with their original values."""
        rejected = self._stored().filter(F.col("verdict") == "quarantined")
        raw_times = {
            time_col: F.col(raw_col) for time_col, raw_col in _RAW_TIME_COLUMNS.items()
        }
        return rejected.withColumns(raw_times).select(*schemas.DELIVERED_TRIPS.names)

    def summary(self) -> DataFrame:
        """Return trip count and revenue per delivery and pickup month (null for rejected rows)."""
        grouped = self._stored().groupBy("file_month", "pickup_month")
        return grouped.agg(F.count("*").alias("trips"), grain.revenue())

    def _stored(self) -> DataFrame:
        manifest_log = ManifestLog(self.spark, self.path)
        paths = map(manifest_log.path, manifest_log.current().folders.values())
        deliveries = (
            read_partitioned(self.spark, path, _STORED_SCHEMA) for path in paths
        )
        return union_all([empty_table(self.spark, _STORED_SCHEMA), *deliveries])


def trips_monthly_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each monthly delivery in order, reload the latest, and return the table summary.

    The reload simulates a redelivered month and must be idempotent.
    """
    trips = SourceTables(spark, data_dir).trips()
    table = TripDeliveryTable(spark, output or new_scratch_path(spark, "ledger"))
    months = sorted(
        month for (month,) in trips.select("file_month").distinct().collect()
    )
    for month in months + months[-1:]:
        table.load(trips.filter(F.col("file_month") == month), month)
    return table.summary()
