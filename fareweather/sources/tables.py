"""Batch and streaming readers for the source tables used by reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareweather import schemas

# Process a backlog in bounded micro-batches and ingest files regardless of modification time.
# By default, Spark silently skips files more than a week older than the newest one.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class SourceTables:
    """Reader for source tables, each a Parquet file or directory at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def trips(self) -> DataFrame:
        """Return one row per delivered trip, with timestamps as unparsed strings."""
        return self._read("taxi_trips", schemas.DELIVERED_TRIPS)

    def readings(self) -> DataFrame:
        """Return one row per delivered sensor reading, with the date as an unparsed string."""
        return self._read("sensor_readings", schemas.DELIVERED_READINGS)

    def zones(self) -> DataFrame:
        """Return one row per taxi zone; ``location_id`` is unique."""
        return self._read("taxi_zones", schemas.ZONE_FILE)

    def nta_documents(self) -> DataFrame:
        """Return one row per JSON file of the neighbourhood export."""
        return self._read("nta_files", schemas.ARCHIVED_DOCUMENTS)

    def trip_lines(self) -> DataFrame:
        """Return one row per line of the archived trip CSV files."""
        return self._read("trip_file_lines", schemas.ARCHIVED_LINES)

    def reading_lines(self) -> DataFrame:
        """Return one row per line of the archived temperature CSV files."""
        return self._read("reading_file_lines", schemas.ARCHIVED_LINES)

    def zone_lines(self) -> DataFrame:
        """Return one row per line of the archived zone lookup CSV files."""
        return self._read("zone_file_lines", schemas.ARCHIVED_LINES)

    def trip_stream(self) -> DataFrame:
        """Return a stream of trips that ingests each file added to the table."""
        return self._stream("taxi_trips", schemas.DELIVERED_TRIPS)

    def reading_stream(self) -> DataFrame:
        """Return a stream of sensor readings that ingests each file added to the table."""
        return self._stream("sensor_readings", schemas.DELIVERED_READINGS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
        # The file stream source rejects a literal path to a single file but accepts a glob.
        return reader.parquet(f"{self.folder}/{name}[.]parquet")
