"""Running totals and exact order statistics that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.functions.values import all_of


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_col: str,
    *,
    bucket: Column | None = None,
) -> DataFrame:
    """Add each group's inclusive cumulative sum (``running``) and ``total`` of ``weight_col``.

    Rows tied on ``order_col`` get the same value. For large groups, pass a ``bucket`` that is
    non-decreasing in ``order_col``. Each bucket is then summed separately and offset by the
    preceding buckets, so the group-wide window sees only one row per bucket, even with no ``keys``.
    Bucketing reads ``df`` twice; materialize it if expensive.
    """
    if bucket is None:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {
                "running": F.sum(weight_col).over(window.orderBy(order_col)),
                "total": F.sum(weight_col).over(window),
            }
        )
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    bucket_sums = bucketed.groupBy(*bucket_keys).agg(F.sum(weight_col).alias("_sum"))
    offsets = with_running_total(bucket_sums, keys, "_bucket", "_sum").select(
        F.struct(*bucket_keys).alias("_cell"),
        (F.col("running") - F.col("_sum")).alias("_offset"),
        "total",
    )
    return (
        bucketed.withColumn(
            "running",
            F.sum(weight_col).over(Window.partitionBy(*bucket_keys).orderBy(order_col)),
        )
        .join(
            offsets,
            all_of(
                F.col(name).eqNullSafe(F.col("_cell")[name]) for name in bucket_keys
            ),
        )
        .withColumn("running", F.col("running") + F.col("_offset"))
        .drop("_bucket", "_cell", "_offset")
    )


def value_at(value_col: str, position_fn: Callable[[Column], Column]) -> Column:
    """Return an aggregate for the value at a sorted position in a histogram with running totals.

    ``position_fn`` maps the group size to a 1-based position; fractional positions round up.
    """
    return F.min(
        F.when(F.col("running") >= position_fn(F.col("total")), F.col(value_col))
    )


def lower_median(value_col: str) -> Column:
    """Return an aggregate for the middle value, or the lower of the middle two."""
    return value_at(value_col, lambda size: size / 2)


def median(value_col: str) -> Column:
    """Return an aggregate for the middle value, or the mean of the middle two."""
    return (
        lower_median(value_col) + value_at(value_col, lambda size: (size + 1) / 2)
    ) / 2
