"""Run detection, gap detection, interpolation and forward fill for hourly time series.

Every operator expects at most one row per series and hour, or per series and interval of hours.
Callers aggregate to that grain first, which bounds each window partition at 8,784 rows per year
regardless of how many raw rows a sensor or zone has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.functions.values import any_of
from fareweather.operators.columns import explode_range


def assign_run_ids(
    series: DataFrame,
    keys: Sequence[str],
    hour_col: str,
    *,
    same: Sequence[str] = (),
    max_step: int | None = 1,
) -> DataFrame:
    """Add a ``run`` id to each contiguous run of rows in a series (gaps and islands).

    A new run starts when a ``same`` column changes or consecutive rows are more than ``max_step``
    hours apart. With ``max_step=None``, gaps never start a new run.
    """
    window = Window.partitionBy(*keys).orderBy(hour_col)
    break_conditions = [
        ~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in same
    ]
    if max_step is not None:
        break_conditions.append(
            F.col(hour_col) - F.lag(hour_col).over(window) > max_step
        )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("run", any_of(break_conditions)).withColumn(
        "run", F.count_if("run").over(cumulative_window)
    )


def assign_overlap_run_ids(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    max_step: int,
) -> DataFrame:
    """Add a ``run`` id shared by intervals that overlap or are at most ``max_step`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(
        "run", F.col(start_col) - max_previous_end > max_step
    ).withColumn("run", F.count_if("run").over(window))


def find_gaps(series: DataFrame, keys: Sequence[str], hour_col: str) -> DataFrame:
    """Return the ``first_absent`` and ``last_absent`` hour of each gap between consecutive rows."""
    next_hour = F.lead(hour_col).over(Window.partitionBy(*keys).orderBy(hour_col))
    return series.select(
        *keys,
        (F.col(hour_col) + 1).alias("first_absent"),
        (next_hour - 1).alias("last_absent"),
    ).filter(F.col("first_absent") <= F.col("last_absent"))


def interpolate(
    series: DataFrame,
    keys: Sequence[str],
    hour_col: str,
    value_col: str,
    *,
    longest_gap: int,
) -> DataFrame:
    """Fill gaps of up to ``longest_gap`` hours by linear interpolation.

    Added rows have ``interpolated`` set to true. Longer gaps are left entirely unfilled.
    """
    window = Window.partitionBy(*keys).orderBy(hour_col)
    intervals = series.withColumns(
        {
            "_span": F.lead(hour_col).over(window) - F.col(hour_col),
            "_rise": F.lead(value_col).over(window) - F.col(value_col),
        }
    )
    span, step = F.col("_span"), F.col("_step")
    fill_count = F.when(span - 1 <= longest_gap, span - 1).otherwise(0)
    delta = F.when(step > 0, F.col("_rise") * step / span).otherwise(0.0)
    return explode_range(intervals, "_step", 0, fill_count).select(
        *keys,
        (F.col(hour_col) + step).alias(hour_col),
        (F.col(value_col) + delta).alias(value_col),
        (step > 0).alias("interpolated"),
    )


def forward_fill(
    series: DataFrame, keys: Sequence[str], hour_col: str, *, hours: int
) -> DataFrame:
    """Forward-fill each row for up to ``hours`` hours, stopping before the series' next row.

    ``known_at`` holds the row's original hour. An equi-join against the result acts as an as-of
    join, without sorting the other side or using a range condition.
    """
    next_hour = F.lead(hour_col).over(Window.partitionBy(*keys).orderBy(hour_col))
    intervals = series.withColumns(
        {
            "known_at": F.col(hour_col),
            "_until": F.least(next_hour - 1, F.col(hour_col) + hours),
        }
    )
    return explode_range(intervals, hour_col, F.col("known_at"), F.col("_until")).drop(
        "_until"
    )


def interpolate_from_neighbours(
    value: Column, keys: Sequence[str], hour_col: str
) -> Column:
    """Return a window expression that estimates ``value`` from its nearest non-null neighbours.

    Interpolates linearly between the preceding and following values, regardless of distance, or
    uses the one available side at either end of the series. Null if no other row has a value.
    """
    hour = F.col(hour_col)
    point = F.when(
        value.isNotNull(), F.struct(hour.alias("hour"), value.alias("value"))
    )
    preceding, following = (
        F.last(point, ignorenulls=True).over(
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for order in (hour.asc(), hour.desc())
    )
    fraction = (hour - preceding["hour"]) / (following["hour"] - preceding["hour"])
    interpolated = preceding["value"] + fraction * (
        following["value"] - preceding["value"]
    )
    return F.coalesce(interpolated, preceding["value"], following["value"])
