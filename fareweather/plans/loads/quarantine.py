"""Validate raw CSV lines and quarantine the invalid ones with a rejection reason."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.values import all_of, any_of
from fareweather.operators.columns import union_all, with_computed
from fareweather.sources.delimited import split_lines, cast_cells
from fareweather.sources.parquet import read_partitioned
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.tables import SourceTables


@dataclass(frozen=True)
class LineFormat:
    """A file's schema, and a predicate that is true when a parsed row struct has no valid time."""

    schema: StructType
    lacks_time: Callable[[Column], Column]


LINE_FORMATS = {
    "trips": LineFormat(
        schemas.TRIP_FILE,
        lambda row: any_of(
            clock.parse_minute(row[name]).isNull() for name in ("pu_date", "do_date")
        ),
    ),
    "readings": LineFormat(
        schemas.READING_FILE,
        lambda row: clock.day_hour_key(
            clock.parse_day(row["date"]), row["hour"]
        ).isNull(),
    ),
}


def classify_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse non-header lines into typed columns and add ``reason``: the first error, or null."""
    row = F.col("row")
    numeric_cols = [
        field.name
        for field in line_format.schema
        if isinstance(field.dataType, NumericType)
    ]
    reason = (
        F.when(F.col("blank"), "blank")
        .when(F.col("ragged"), "cell_count")
        .when(all_of(map(F.isnull, line_format.schema.names)), "all_empty")
        .when(
            any_of(F.isnotnull(name) & row[name].isNull() for name in numeric_cols),
            "bad_number",
        )
        .when(line_format.lacks_time(row), "bad_time")
    )
    cells = split_lines(lines, line_format.schema)
    typed = with_computed(cells, row=F.struct(*cast_cells(line_format.schema)))
    return with_computed(typed, reason=reason).select(
        "file_name", "line_no", "reason", "line", "row.*"
    )


def validate_lines(lines: DataFrame, source: str, output: str) -> DataFrame:
    """Validate and write numbered ``trips`` or ``readings`` lines, and return the invalid ones.

    Typed rows go to ``<output>/<source>/verdict=accepted``, and invalid lines with their raw text
    to ``verdict=quarantined``. Both partitions are written in one pass without a shuffle, so every
    line is in exactly one.
    """
    is_invalid = F.isnotnull("reason")
    classified = classify_lines(lines, LINE_FORMATS[source]).withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "verdict": F.when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
    path = f"{output}/{source}"
    writer = classified.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="verdict")
    return (
        read_partitioned(lines.sparkSession, path, classified.schema)
        .filter(F.col("verdict") == "quarantined")
        .select(F.lit(source).alias("source"), "file_name", "line_no", "reason", "line")
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the archived trip and temperature files, and return the quarantined lines."""
    tables = SourceTables(spark, data_dir)
    output = output or new_scratch_path(spark, "validated")
    lines_by_source = {"trips": tables.trip_lines(), "readings": tables.reading_lines()}
    return union_all(
        validate_lines(df, source, output) for source, df in lines_by_source.items()
    )
