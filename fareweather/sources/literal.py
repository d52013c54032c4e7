"""Create empty DataFrames and small DataFrames from in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def table_from_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with the given schema, using Arrow so the planner has size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    for row in rows:
        if len(row) != len(struct_type):
            raise ValueError(f"row {row} must have {len(struct_type)} values")
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def lookup_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a lookup table keyed by its first column.

    Raises ``ValueError`` on null values or duplicate keys.
    """
    rows = [tuple(row) for row in rows]
    for row in rows:
        if any(value is None for value in row):
            raise ValueError(f"lookup row {row} holds a null")
    if len({row[:1] for row in rows}) < len(rows):
        raise ValueError("lookup rows repeat a key")
    return table_from_rows(spark, rows, schema)
