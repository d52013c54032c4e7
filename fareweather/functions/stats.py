"""Temperature bands and aggregates that safely handle degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareweather.functions.values import ColumnOrName, round_for_comparison

# Temperature band width and "hot" threshold, in degrees Fahrenheit.
BAND_WIDTH = 5
HOT_THRESHOLD = 85.0

_MIN_SPAN = 1e-6


def temperature_band(temperature: ColumnOrName, width: int = BAND_WIDTH) -> Column:
    """Return the lower bound of the band containing a temperature."""
    return F.try_multiply(
        F.floor(round_for_comparison(temperature) / width), F.lit(width)
    )


def varies(value: ColumnOrName) -> Column:
    """Aggregate: whether the group's values differ by more than floating-point noise."""
    return F.max(value) - F.min(value) >= _MIN_SPAN


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: least-squares slope of ``y`` on ``x``; null if ``x`` is constant."""
    return F.when(varies(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def correlation(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: Pearson correlation coefficient; null if either column is constant."""
    stddev_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(
        varies(x) & varies(y), F.try_divide(F.covar_pop(x, y), stddev_product)
    )
