"""Helpers for adding columns, exploding rows and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions.names import split_name
from fareweather.functions.values import ColumnOrName, as_column


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, in order, evaluating each once per row.

    Catalyst inlines a projected expression into every filter and inferred null check on it, which
    can parse the same text four times. It does not push those predicates through a generator, so
    each value is exploded from a single-element array. Filters on other columns are still pushed
    down to the scan.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def explode_range(
    df: DataFrame, output_col: str, start: int | Column, end: int | Column
) -> DataFrame:
    """Repeat every row for each integer ``output_col`` from ``start`` to ``end``, inclusive."""
    return df.withColumn(
        output_col, F.explode(F.sequence(F.lit(start), F.lit(end), F.lit(1)))
    )


def explode_names(df: DataFrame, column: str, delimiter: str) -> DataFrame:
    """Explode a delimited column into one row per value. Nulls produce no rows."""
    return df.withColumn(column, F.explode(split_name(column, delimiter)))


def stack_variants(*variants: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator column that emits one row per variant, each with the same column names.

    This lets a single scan count a row in several roles, such as pickup and drop-off.
    """
    structs = (
        F.struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
