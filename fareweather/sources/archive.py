"""Convert between source files and archive tables, which store one row per line or per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather.sources.delimited import strip_line_ending

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_POSITION_BITS = 33


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as rows of ``file_name``, ``line_no`` and ``line``.

    Lines are numbered within each file split and offset by the line counts of the preceding
    splits, so a large file is never shuffled to a single task.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        strip_line_ending(F.col("value")).alias("line"),
    )
    split_keys = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(
            *split_keys,
            (F.sum("count").over(file_window) - F.col("count")).alias("offset"),
        )
    )
    split_window = Window.partitionBy(*split_keys).orderBy("position")
    return (
        lines.withColumn("position", F.monotonically_increasing_id())
        .withColumn("position", F.row_number().over(split_window))
        .join(offsets, split_keys)
        .select(
            "file_name", (F.col("offset") + F.col("position")).alias("line_no"), "line"
        )
    )


def restore_csv_files(lines: DataFrame, schema: StructType, output_dir: str) -> str:
    """Write archived lines unchanged to CSV files in a new directory and return its path.

    Each partition is written with its own header. This avoids a shuffle and restores a large
    source file as multiple files.
    """
    partition_start_id = F.shiftleft(
        F.spark_partition_id().cast("long"), _POSITION_BITS
    )
    header = F.when(
        F.monotonically_increasing_id() == partition_start_id, ",".join(schema.names)
    )
    output_lines = lines.filter(F.col("line_no") > 1).select(
        F.concat_ws("\n", header, "line")
    )
    output_lines.write.option("maxRecordsPerFile", 0).text(output_dir)
    return output_dir


def restore_documents(documents: DataFrame, output_dir: str) -> str:
    """Write one file per archived document to a new directory and return its path."""
    documents.select("body").write.option("maxRecordsPerFile", 1).text(output_dir)
    return output_dir
