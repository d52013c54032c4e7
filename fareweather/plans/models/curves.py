"""Piecewise-linear temperature response curves per zone, shared by the demand models.

The input has one row per zone and hour, with the time-of-day ``slot``, ``avg_temp``, the observed
pickups in ``seen`` (null if excluded from training) and the baseline pickups in ``usual``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareweather.functions.values import (
    ColumnOrName,
    sum_columns,
    as_column,
    clamp,
    zero_if_null,
)
from fareweather.operators.regression import fit_linear

RAMP_COLUMNS = tuple(f"ramp_{segment}" for segment in range(5))
# Weight of a zone's curvature term in the slope of each segment, from coldest to hottest.
_CURVATURE_BASIS = (-1.0, -0.5, 0.0, 0.5, 1.0)
# The priors assume that one degree changes citywide demand by about 2%, and that a zone's response
# deviates from the citywide one by about 1.5%.
_CITY_RIDGE = 1 / 0.02**2
_ZONE_RIDGE = 1 / 0.015**2


@dataclass(frozen=True)
class Knots:
    """Evenly spaced temperature breakpoints. The curve is constant outside their range."""

    points: tuple[float, ...]

    @classmethod
    def spanning(cls, zone_hours: DataFrame) -> Knots:
        """Build knots from the 1st to the 99th percentile of ``avg_temp``, to ignore outliers."""
        low, high = map(
            round, zone_hours.approxQuantile("avg_temp", [0.01, 0.99], 1e-4) or (0, 0)
        )
        step = max((high - low) / len(RAMP_COLUMNS), 1.0)
        return cls(
            tuple(
                round(low + step * index, 1) for index in range(len(RAMP_COLUMNS) + 1)
            )
        )

    def ramps(self, temperature_col: str) -> list[Column]:
        """Return the temperature clamped to each segment, preserving nulls."""
        return [
            clamp(temperature_col, low, high) for low, high in pairwise(self.points)
        ]


def comparable_hours_window() -> WindowSpec:
    """Return a window over hours with the same zone, time of day and day type."""
    return Window.partitionBy("location_id", "slot")


def with_ramp_features(zone_hours: DataFrame, knots: Knots) -> DataFrame:
    """Add ``RAMP_COLUMNS``: each ramp mean-centred over comparable training hours, or 0 if unknown.

    Centring within comparable hours avoids confounding the afternoon rush with the afternoon heat.
    """
    is_training = F.isnotnull("seen")
    window = comparable_hours_window()
    ramps = knots.ramps("avg_temp")
    centred = (
        zero_if_null(ramp - F.avg(F.when(is_training, ramp)).over(window))
        for ramp in ramps
    )
    return zone_hours.withColumns(dict(zip(RAMP_COLUMNS, centred)))


def fit_slopes(zone_hours: DataFrame) -> DataFrame:
    """Fit ``slopes`` per ``location_id``: the relative change in demand per degree in each segment.

    These are the citywide slopes plus zone-specific linear and curvature terms. Both terms are
    shrunk towards 0, so a busy zone can differ in shape while a quiet one follows the citywide fit.
    """
    observed, baseline = F.col("seen"), F.col("usual")
    zone_hours = zone_hours.filter(observed.isNotNull())
    ramps = [F.col(name) for name in RAMP_COLUMNS]
    city_fit = fit_linear(
        zone_hours,
        F.array(*ramps),
        len(ramps),
        F.try_divide(observed, baseline),
        baseline,
        _CITY_RIDGE,
    )
    zone_stats = (
        zone_hours.select(
            "location_id",
            "usual",
            sum_columns(ramps).alias("x"),
            sum_columns(
                weight * ramp for weight, ramp in zip(_CURVATURE_BASIS, ramps)
            ).alias("z"),
            (observed - baseline * (1 + city_fit.effect(ramps))).alias("y"),
        )
        .groupBy("location_id")
        .agg(
            F.expr(f"sum(usual * x * x) + {_ZONE_RIDGE} AS xx"),
            F.expr(f"sum(usual * z * z) + {_ZONE_RIDGE} AS zz"),
            F.expr("sum(usual * x * z) AS xz"),
            F.expr("sum(x * y) AS xy"),
            F.expr("sum(z * y) AS zy"),
        )
    )
    slope_offset = F.expr("(zz * xy - xz * zy) / (xx * zz - xz * xz)")
    curvature = F.expr("(xx * zy - xz * xy) / (xx * zz - xz * xz)")
    slopes = (
        slope + slope_offset + weight * curvature
        for slope, weight in zip(city_fit.coefficients, _CURVATURE_BASIS)
    )
    return zone_stats.select("location_id", F.array(*slopes).alias("slopes"))


def demand_lift(ramps: Sequence[ColumnOrName]) -> Column:
    """Return the relative change in demand: the dot product of a row's ``slopes`` and ``ramps``."""
    return sum_columns(
        F.get("slopes", segment) * as_column(ramp) for segment, ramp in enumerate(ramps)
    )
