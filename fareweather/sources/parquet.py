"""Read and write partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from fareweather.sources.literal import empty_table

# Hash rows into at least this many shuffle partitions, so that few keys share a partition with a
# skewed key and get split along with it. AQE coalesces the small partitions afterwards.
_MIN_BUCKETS = 1000


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    cluster_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    measures: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Overwrite the dataset at ``path``, partitioned by the ``partition_by`` columns.

    Rows are rebalanced first, so a small partition produces one file instead of one per task, and
    AQE splits a skewed partition across writers. ``cluster_by`` also clusters and sorts rows within
    each partition to enable data skipping. ``keep_other_partitions`` enables dynamic partition
    overwrite, which replaces only the partitions present in ``df``. Returns the ``measures``
    aggregates observed during the write, without an extra scan.
    """
    layout_cols = [*partition_by, *cluster_by]
    num_buckets = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
    )
    df = df.hint("rebalance", num_buckets, *layout_cols)
    observation = Observation()
    if measures:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in measures.items())
        )
    mode = "dynamic" if keep_other_partitions else "static"
    writer = df.sortWithinPartitions(*layout_cols).write.option(
        "partitionOverwriteMode", mode
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return observation.get if measures else {}


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read the dataset at ``path`` with the types and column order of ``schema``.

    If ``only`` is given, read just those partition directories.
    """
    paths = [path] if only is None else [f"{path}/{subdir}" for subdir in sorted(only)]
    if not paths:
        return empty_table(spark, schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    return df.select(*schema.names)
