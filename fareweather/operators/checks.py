"""Row-count and missing-value checks. All metrics for a table are computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fareweather.functions.values import (
    finite_or_null,
    supports_nan,
    missing_cells,
    zero_if_null,
    quote_identifier,
)
from fareweather.operators.columns import stack_variants, union_all


class QualityError(ValueError):
    """Raised when a data quality check fails. ``report`` holds all results, including passes."""

    def __init__(self, report: list[Row]) -> None:
        self.report = report
        failures = (
            f"{row.check_name} of {row.table_name} is {row.observed}, expected {row.expected}"
            for row in report
            if not row.passed
        )
        super().__init__("quality checks failed: " + "; ".join(failures))


def summarise_tables(
    tables: Mapping[str, DataFrame], measure_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``row_count`` and ``missing_cells`` (null or NaN, in any column) per ``table_name``.

    ``measure_sum`` is a control total: the sum of the finite values in the column that
    ``measure_cols`` specifies for the table. To check a subset of columns, select them first.
    """

    def summarise(name: str, df: DataFrame) -> DataFrame:
        aggregates = summary_aggregates(df, (measure_cols or {}).get(name)).items()
        return df.agg(
            F.lit(name).alias("table_name"), *(expr.alias(n) for n, expr in aggregates)
        )

    return union_all(summarise(name, df) for name, df in tables.items())


def summary_aggregates(df: DataFrame, measure_col: str | None) -> dict[str, Column]:
    """Return the aggregate expressions for one row of ``summarise_tables``."""
    return {
        "row_count": F.count("*"),
        "missing_cells": zero_if_null(F.sum(missing_cells(df.schema))),
        "measure_sum": (
            F.sum(finite_or_null(measure_col)) if measure_col else F.lit(None)
        ).cast("double"),
    }


def summarise_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``nulls`` and ``nans`` per column, along with each table's rows and missing cells."""

    def summarise(name: str, df: DataFrame) -> DataFrame:
        null_exprs = [
            f"count(*) - count({quote_identifier(field.name)})" for field in df.schema
        ]
        nan_exprs = [
            (
                f"count_if(isnan({quote_identifier(field.name)}))"
                if supports_nan(field)
                else "0L"
            )
            for field in df.schema
        ]
        counts_df = df.selectExpr(
            "count(*) AS row_count",
            f"array({', '.join(null_exprs)}) AS nulls",
            f"array({', '.join(nan_exprs)}) AS nans",
            f"{' + '.join(null_exprs + nan_exprs)} AS table_missing",
        )
        column_stats = F.arrays_zip(
            F.lit(df.columns).alias("column_name"), "nulls", "nans"
        )
        return counts_df.select(
            F.lit(name).alias("table_name"),
            F.inline(column_stats),
            "row_count",
            "table_missing",
        )

    return union_all(summarise(name, df) for name, df in tables.items()).select(
        "table_name", "column_name", "row_count", "nulls", "nans", "table_missing"
    )


def build_check_report(
    summary_df: DataFrame, expected_row_counts: Mapping[str, int]
) -> DataFrame:
    """Build a report with one row per table and check from a ``summarise_tables`` result.

    Every table gets a ``no_missing`` check. Tables in ``expected_row_counts`` also get a
    ``row_count`` check.
    """
    checks = stack_variants(
        {
            "check_name": F.lit("row_count"),
            "observed": "row_count",
            "expected": _expected_rows(expected_row_counts),
        },
        {
            "check_name": F.lit("no_missing"),
            "observed": "missing_cells",
            "expected": F.lit(0),
        },
    )
    passed = F.col("observed") == F.col("expected")
    return (
        summary_df.select("table_name", checks)
        .filter(F.isnotnull("expected"))
        .select(
            "check_name", "table_name", "observed", "expected", passed.alias("passed")
        )
    )


def with_check_status(
    summary_df: DataFrame, expected_row_counts: Mapping[str, int]
) -> DataFrame:
    """Add ``passed`` to a ``summarise_tables`` result, true if the table passes all its checks."""
    row_count_matches = F.coalesce(
        F.col("row_count") == _expected_rows(expected_row_counts), F.lit(True)
    )
    return summary_df.withColumn(
        "passed", row_count_matches & (F.col("missing_cells") == 0)
    )


def enforce(report_df: DataFrame) -> None:
    """Raise a ``QualityError`` listing the failures, if any, in a ``build_check_report`` result."""
    results = sorted(report_df.collect())
    if not all(row.passed for row in results):
        raise QualityError(results)


def _expected_rows(expected_row_counts: Mapping[str, int]) -> Column:
    cases = (
        F.when(F.col("table_name") == name, count)
        for name, count in expected_row_counts.items()
    )
    return F.coalesce(*cases, F.lit(None)).cast("long")
