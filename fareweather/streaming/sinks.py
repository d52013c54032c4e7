"""Streaming sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.parquet import read_partitioned, write_partitioned
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.versioned import MergeOnReadTable, MergeTable

_BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` callable that returns its output so far.

    The checkpoint is stored in ``folder`` alongside the output tables. Starting a job with the same
    folder resumes from that checkpoint.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger).start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, await termination and return the output table."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def resolve_stream_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path with no existing checkpoint."""
    return output or new_scratch_path(spark, "stream")


def upsert_aggregates_job(
    aggregates_df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    partition_expr: Column | None = None,
) -> StreamJob:
    """Build a job that upserts streaming aggregates into a table partitioned by ``partition_expr``.

    Each micro-batch emits the full totals for its updated keys, so replays are idempotent. Without
    ``partition_expr``, totals are appended to a merge-on-read table and compacted periodically.
    """
    table_args = aggregates_df.sparkSession, f"{output_dir}/table", aggregates_df.schema
    table = (
        MergeOnReadTable(*table_args)
        if partition_expr is None
        else MergeTable(*table_args, partition_expr)
    )
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, keys)
    )
    return StreamJob(writer, output_dir, table.read)


class BatchLog:
    """An append-only Parquet table partitioned by batch ID, so a replay overwrites its own output.

    If ``by`` is set, the table is partitioned by that column first, then by batch ID.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, by: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType([*schema, StructField(_BATCH_ID_COLUMN, LongType())])
        self._by = by
        HadoopFolder(spark, path).create()

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self._by:
            batch_df = df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id))
            write_partitioned(
                batch_df,
                self._path,
                [self._by, _BATCH_ID_COLUMN],
                keep_other_partitions=True,
            )
        else:
            df.write.parquet(
                f"{self._path}/{_BATCH_ID_COLUMN}={batch_id}", mode="overwrite"
            )

    def read(self) -> DataFrame:
        return read_partitioned(self._spark, self._path, self._schema).drop(
            _BATCH_ID_COLUMN
        )

    def read_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the rows that earlier batches wrote to the ``by`` partitions in ``batch_df``.

        Files in other partitions are not listed.
        """
        partition_dirs = set(HadoopFolder(self._spark, self._path).names())
        if partition_dirs:
            partition_values = batch_df.select(self._by).distinct().collect()
            partition_dirs &= {f"{self._by}={value}" for (value,) in partition_values}
        existing_df = read_partitioned(
            self._spark, self._path, self._schema, only=partition_dirs
        )
        return existing_df.filter(F.col(_BATCH_ID_COLUMN) < batch_id).drop(
            _BATCH_ID_COLUMN
        )
