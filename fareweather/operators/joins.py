"""Size-based broadcast hints for joins.

This module holds the library's only broadcast hint, guarded by a size check. Larger inputs fall
back to a shuffle join, where adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from fareweather.functions.values import sum_columns, zero_if_null
from fareweather.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 64 * 1024**2
_WORD_BYTES = 8


def broadcast_if_small(df: DataFrame, upper_bound_bytes: int) -> DataFrame:
    """Add a broadcast hint if a known upper bound on the size is within the broadcast threshold."""
    return F.broadcast(df) if upper_bound_bytes <= BROADCAST_BYTES else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table, estimate its size and add a broadcast hint if it is small.

    Otherwise Spark only discovers that a derived table is small after shuffling the fact table.
    """
    row_bytes = _WORD_BYTES + sum_columns(map(_estimate_field_bytes, df.schema))
    lookup, metrics = materialize_with_metrics(df, size=zero_if_null(F.sum(row_bytes)))
    return broadcast_if_small(lookup, metrics["size"])


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, AtomicType) and not isinstance(
        data_type, (StringType, BinaryType)
    ):
        return F.lit(_WORD_BYTES)
    return _WORD_BYTES + zero_if_null(
        F.octet_length(F.col(field.name).cast("string"))
    ).cast("long")
