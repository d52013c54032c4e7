"""Staging for the star schema's four inputs: apply types, parse timestamps and split names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.names import NTA_DELIMITER, ZONE_DELIMITER
from fareweather.operators.columns import explode_names, with_computed
from fareweather.sources.archive import restore_csv_files, restore_documents
from fareweather.sources.delimited import read_csv
from fareweather.sources.json_rows import explode_data_rows, field_at, read_documents
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.tables import SourceTables


def stage_trips(trips: DataFrame) -> DataFrame:
    """Parse pickup and drop-off timestamps, adding the day and hour of each and pickup month."""
    parsed = with_computed(
        trips,
        pu_date=clock.parse_minute("pu_date"),
        do_date=clock.parse_minute("do_date"),
    )
    return parsed.withColumns(
        {
            "month": F.month("pu_date"),
            "pu_day": F.dayofmonth("pu_date"),
            "do_day": F.dayofmonth("do_date"),
            "pu_hour": F.hour("pu_date"),
            "do_hour": F.hour("do_date"),
        }
    )


def stage_readings(readings: DataFrame) -> DataFrame:
    """Parse ``date`` to a midnight timestamp and add month and day columns."""
    parsed = with_computed(readings, date=clock.parse_day("date").cast("timestamp_ntz"))
    return parsed.withColumns({"month": F.month("date"), "day": F.dayofmonth("date")})


def stage_zones(zones: DataFrame, delimiter: str = ZONE_DELIMITER) -> DataFrame:
    """Explode compound taxi zone names into one row per zone and name."""
    return explode_names(zones, "nta_name", delimiter)


def parse_nta_rows(
    documents: DataFrame, positions: Mapping[str, int] = schemas.NTA_POSITIONS
) -> DataFrame:
    """Extract the borough, code and unsplit name from each row of the neighbourhood export."""
    fields = (
        field_at("row", position).alias(name) for name, position in positions.items()
    )
    return explode_data_rows(documents).select(*fields)


def stage_ntas(ntas: DataFrame, delimiter: str = NTA_DELIMITER) -> DataFrame:
    """Explode compound neighbourhood names into one row per neighbourhood and name."""
    return explode_names(ntas, "nta_name", delimiter)


@dataclass(frozen=True)
class InputFiles:
    """Paths to the source files. Each path is a file, a directory or a glob."""

    trips: str
    readings: str
    zones: str
    ntas: str

    @classmethod
    def under(cls, base_dir: str) -> InputFiles:
        """Return the paths for the default layout, with one subdirectory per input."""
        return cls(
            *(f"{base_dir}/{name}" for name in ("trips", "readings", "zones", "ntas"))
        )

    @classmethod
    def restored_from(cls, tables: SourceTables) -> InputFiles:
        """Restore the archived source files to a scratch directory and return their paths."""
        files = cls.under(new_scratch_path(tables.spark, "files"))
        restore_csv_files(tables.trip_lines(), schemas.TRIP_FILE, files.trips)
        restore_csv_files(tables.reading_lines(), schemas.READING_FILE, files.readings)
        restore_csv_files(tables.zone_lines(), schemas.ZONE_FILE, files.zones)
        restore_documents(tables.nta_documents(), files.ntas)
        return files


class RawInputs(NamedTuple):
    """The four typed inputs before staging, with timestamps as strings and names unsplit."""

    trips: DataFrame
    readings: DataFrame
    zones: DataFrame
    ntas: DataFrame

    @classmethod
    def from_files(cls, spark: SparkSession, files: InputFiles) -> RawInputs:
        return cls(
            read_csv(spark, files.trips, schemas.TRIP_FILE),
            read_csv(spark, files.readings, schemas.READING_FILE),
            read_csv(spark, files.zones, schemas.ZONE_FILE),
            parse_nta_rows(read_documents(spark, files.ntas)),
        )

    @classmethod
    def from_tables(cls, tables: SourceTables) -> RawInputs:
        ntas = parse_nta_rows(tables.nta_documents())
        return cls(tables.trips(), tables.readings(), tables.zones(), ntas)

    def staged(self) -> dict[str, DataFrame]:
        """Return the inputs keyed by name, with timestamps parsed and names split."""
        return {
            "trips": stage_trips(self.trips),
            "readings": stage_readings(self.readings),
            "zones": stage_zones(self.zones),
            "ntas": stage_ntas(self.ntas),
        }


def read_archived_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Restore archived lines to CSV files and read them with the regular source reader."""
    spark = lines.sparkSession
    return read_csv(
        spark, restore_csv_files(lines, schema, new_scratch_path(spark, "csv")), schema
    )


def read_archived_documents(documents: DataFrame) -> DataFrame:
    """Restore archived documents to JSON files and read them with the regular source reader."""
    spark = documents.sparkSession
    return read_documents(
        spark, restore_documents(documents, new_scratch_path(spark, "json"))
    )


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip CSV files, with both timestamps parsed and their calendar fields added."""
    lines = SourceTables(spark, data_dir).trip_lines()
    return stage_trips(read_archived_csv(lines, schemas.TRIP_FILE))


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the temperature CSV files, with the date parsed and its month and day added."""
    lines = SourceTables(spark, data_dir).reading_lines()
    return stage_readings(read_archived_csv(lines, schemas.READING_FILE))


def ingest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup CSV files, one row per zone name."""
    lines = SourceTables(spark, data_dir).zone_lines()
    return stage_zones(read_archived_csv(lines, schemas.ZONE_FILE))


def ingest_ntas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the neighbourhood JSON files, one row per neighbourhood name."""
    documents = read_archived_documents(SourceTables(spark, data_dir).nta_documents())
    return stage_ntas(parse_nta_rows(documents))
