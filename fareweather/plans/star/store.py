"""Partitioned Parquet storage for the star schema tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.plans.star.builders import StarSchema
from fareweather.sources.parquet import read_partitioned, write_partitioned
from fareweather.sources.versioned import ManifestLog

SCHEMAS = {
    "times": schemas.TIMES,
    "locations": schemas.LOCATIONS,
    "trips": schemas.TRIPS,
    "temperatures": schemas.TEMPERATURES,
}
PARTITION_COLUMN = {
    "times": "weekday",
    "locations": "service_zone",
    "trips": "pu_location_id",
    "temperatures": "location_id",
}

# Partition values that would be read back as null are escaped with a trailing tilde. The same
# values already followed by tildes are escaped too, so distinct values never collide.
_NULL_PARTITION_PATTERN = r"\A(__HIVE_DEFAULT_PARTITION__)?~*\z"


def write_table(
    name: str,
    table: DataFrame,
    path: str,
    by: Sequence[str] | None = None,
    measures: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Overwrite ``path`` with a star schema table, partitioned by ``by`` or its default column.

    Returns the ``measures`` aggregated over the written rows.
    """
    if name == "locations":
        zone = F.col("service_zone")
        escaped = F.when(
            zone.rlike(_NULL_PARTITION_PATTERN), F.concat(zone, F.lit("~"))
        ).otherwise(zone)
        table = table.withColumn("service_zone", escaped)
    return write_partitioned(
        table, path, by or [PARTITION_COLUMN[name]], measures=measures
    )


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a star schema table with its declared types and column order."""
    table = read_partitioned(spark, path, SCHEMAS[name])
    zone = F.col("service_zone")
    if name != "locations":
        return table
    unescaped = F.when(
        zone.rlike(_NULL_PARTITION_PATTERN), F.left(zone, F.length(zone) - 1)
    ).otherwise(zone)
    return table.withColumn("service_zone", unescaped)


@dataclass(frozen=True)
class StarStore:
    """A directory with one partitioned Parquet dataset per table.

    ``by_route`` also partitions trips by drop-off zone. This creates tens of thousands of
    partitions and is only worthwhile when individual routes are large and are read separately.
    """

    spark: SparkSession
    path: str
    by_route: bool = False

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        self.write_measured(name, table, {})
        return self.read(name)

    def write_measured(
        self, name: str, table: DataFrame, measures: Mapping[str, Column]
    ) -> dict[str, Any]:
        """Overwrite a table and return aggregates over the written rows."""
        partition_columns = [PARTITION_COLUMN[name]]
        if name == "trips" and self.by_route:
            partition_columns.append("do_location_id")
        metrics = write_table(
            name, table, f"{self.path}/{name}", partition_columns, measures
        )
        manifest = self._stand_ins.current()
        if name in manifest.folders:
            remaining_folders = {
                table_name: folder
                for table_name, folder in manifest.folders.items()
                if table_name != name
            }
            self._stand_ins.commit(manifest, remaining_folders)
        return metrics

    def replace(self, name: str, table: DataFrame) -> None:
        """Atomically replace a small table, so ``read`` sees a complete version after a crash.

        Reads are served from a committed temporary copy while the table's directory is rewritten.
        """
        manifest = self._stand_ins.current()
        temp_folder = self._stand_ins.new_folder()
        write_table(name, table, self._stand_ins.path(temp_folder))
        self._stand_ins.commit(manifest, manifest.folders | {name: temp_folder})
        self.write(name, self.read(name))

    def read(self, name: str) -> DataFrame:
        temp_folder = self._stand_ins.current().folders.get(name)
        path = (
            self._stand_ins.path(temp_folder) if temp_folder else f"{self.path}/{name}"
        )
        return read_table(self.spark, name, path)

    @property
    def _stand_ins(self) -> ManifestLog:
        return ManifestLog(self.spark, f"{self.path}/stand-ins")

    def read_star(self) -> StarSchema:
        return StarSchema(*map(self.read, StarSchema._fields))
