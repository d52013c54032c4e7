"""Column expressions for missing values, non-finite values and strict parsing."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

ColumnOrName = Column | str

_COMPARISON_DECIMALS = 6


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Sum one or more columns from left to right."""
    return reduce(operator.add, map(as_column, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: sum of ``value`` over rows matching ``condition``; 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite; null for null. NaN fails as Spark sorts it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def clamp(column: str, low: float, high: float) -> Column:
    """Clamp a column between ``low`` and ``high``, preserving nulls."""
    value = quote_identifier(column)
    return F.expr(
        f"if({value} < {low}D, {low}D, if({value} > {high}D, {high}D, {value}))"
    )


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a computed double to six decimals so that summation order cannot affect comparisons."""
    return F.round(value, _COMPARISON_DECIMALS)


def supports_nan(field: StructField) -> bool:
    """Return whether the field's type supports NaN. ``NaN`` in a string column is ordinary text."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Return whether the field's value is null or NaN."""
    return F.expr(_is_missing_sql(field))


def missing_cells(fields: Iterable[StructField]) -> Column:
    """Count the null or NaN values in each row across the given fields."""
    return F.expr(" + ".join(f"int({_is_missing_sql(field)})" for field in fields))


def _is_missing_sql(field: StructField) -> str:
    column = quote_identifier(field.name)
    return (
        f"isnull({column}) OR isnan({column})"
        if supports_nan(field)
        else f"isnull({column})"
    )


def parse_cell(field: StructField) -> Column:
    """Strictly cast the field's string column to its declared type; null if invalid or overflowing.

    An integer is an optional sign and digits, and a double is a decimal number or ``NaN``. A plain
    cast would also accept padding, ``1.5d``, ``inf`` and ``0x1p3``, so the characters are validated
    first. Using ``trim`` for this is several times faster than a regular expression.
    """
    column = quote_identifier(field.name)
    sql_type = field.dataType.simpleString()
    is_numeric = f"trim(LEADING '0123456789.+-eE' FROM {column}) = ''"
    if isinstance(field.dataType, IntegralType):
        value = f"try_cast(if({is_numeric}, {column}, NULL) AS {sql_type})"
    elif supports_nan(field):
        number = f"try_cast(if({is_numeric} OR {column} = 'NaN', {column}, NULL) AS {sql_type})"
        value = f"nullif(nullif({number}, {sql_type}('inf')), {sql_type}('-inf'))"
    else:
        value = f"try_cast({column} AS {sql_type})"
    return F.expr(f"{value} AS {column}")
