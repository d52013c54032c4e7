"""Parse CSV with an explicit schema from batch files, file streams or archived lines.

All three share one line parser. Lines end at ``\\n``; one preceding ``\\r`` is stripped. The header
and lines that are empty or all spaces are skipped. Cells map to columns by position. Missing cells,
empty cells and malformed numbers become null without dropping the row, and extra cells are ignored,
so a malformed line never fails a load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fareweather.functions.values import parse_cell, quote_identifier
from fareweather.operators.columns import with_computed
from fareweather.sources.tables import FILE_STREAM_OPTIONS

# Only Spark's CSV source can skip the header of each file. These separator, quote and escape
# characters cannot occur in input decoded as Latin-1, so the reader returns whole lines.
_BYTE_PRESERVING_ENCODING = "iso-8859-1"
_RAW_LINE_OPTIONS = {
    "encoding": _BYTE_PRESERVING_ENCODING,
    "sep": "\u0100",
    "quote": "\u0101",
    "escape": "\u0101",
}
# Matches a quoted cell (inner quotes escaped by doubling), or else anything up to the next comma.
_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED_CELL_PATTERN = r'\A"(?:[^"]++|"")*+"\z'


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, directory or glob with the given schema."""
    return _read_typed_rows(lambda: spark.read, path, schema)


def stream_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream CSV files from a directory with the given schema."""
    return _read_typed_rows(
        lambda: spark.readStream.options(**FILE_STREAM_OPTIONS), path, schema
    )


def split_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split archived lines, skipping headers and adding one string column per schema field.

    ``blank`` flags lines that are empty or all spaces. ``ragged`` flags lines whose cell count
    does not match the schema.
    """
    return _with_cells(lines.filter(F.col("line_no") > 1), schema).select(
        *lines.columns,
        *_extract_text_cells(schema),
        (F.trim("line") == "").alias("blank"),
        (F.size("cells") != len(schema)).alias("ragged"),
    )


def cast_cells(schema: StructType) -> list[Column]:
    """Return expressions that parse each schema field from the string column of the same name."""
    return [parse_cell(field) for field in schema]


def strip_line_ending(line: Column) -> Column:
    """Strip one trailing ``\\r``, if present, from a line already split on ``\\n``."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _read_typed_rows(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    path: str,
    schema: StructType,
) -> DataFrame:
    value = F.col("value")
    csv_lines = (
        reader_factory()
        .options(**_RAW_LINE_OPTIONS)
        .csv(path, "value string", header=True, lineSep="\n")
    )
    # The CSV source also skips lines of only tabs or control characters. A text scan recovers them.
    skipped_lines = (
        reader_factory()
        .text(path, lineSep="\n")
        .filter((value < "!") & ~value.rlike(r"[^\x00-\x20]"))
    )
    lines = (
        with_computed(
            csv_lines, value=F.encode(value, _BYTE_PRESERVING_ENCODING).cast("string")
        )
        .union(skipped_lines.filter(F.trim(strip_line_ending(value)) != ""))
        .select(strip_line_ending(value).alias("line"))
    )
    return (
        _with_cells(lines, schema)
        .select(*_extract_text_cells(schema))
        .select(*cast_cells(schema))
    )


def _with_cells(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``cells`` array, with empty cells as null and at most one element beyond the schema."""
    line, max_cells = F.col("line"), len(schema) + 1

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.rlike(_QUOTED_CELL_PATTERN), unescaped).otherwise(cell)

    raw_cells = F.slice(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_PATTERN)),
        1,
        max_cells,
    )
    cells = F.when(line.contains('"'), F.transform(raw_cells, unquote))
    cells = cells.otherwise(F.split(line, ",", max_cells))
    return with_computed(
        lines, cells=F.transform(cells, lambda cell: F.when(cell != "", cell))
    )


def _extract_text_cells(schema: StructType) -> list[Column]:
    return [
        F.expr(f"get(cells, {index}) AS {quote_identifier(name)}")
        for index, name in enumerate(schema.names)
    ]
