"""Weighted ridge regression, fitted by MLlib and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import sum_columns
from fareweather.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class LinearFit:
    """An intercept and one coefficient per feature."""

    intercept: float
    coefficients: tuple[float, ...]

    def effect(self, features: Sequence[Column]) -> Column:
        """Return the dot product of ``features`` and the leading coefficients (no intercept)."""
        return sum_columns(
            coef * feature for coef, feature in zip(self.coefficients, features)
        )


def fit_linear(
    df: DataFrame,
    features: Column,
    num_features: int,
    target: Column,
    weight: Column,
    ridge: float,
) -> LinearFit:
    """Regress ``target`` on the ``features`` array; return all zeros if no weight is positive.

    ``ridge`` is the L2 regularisation strength. Its effect decreases as the total weight grows.
    """
    training_df, metrics = materialize_with_metrics(
        df.filter(weight > 0).select(
            features.cast("array<double>").alias("features"),
            target.alias("label"),
            weight.cast("double").alias("weight"),
        ),
        weight=F.sum("weight"),
    )
    if not metrics["weight"]:
        return LinearFit(0.0, (0.0,) * num_features)
    model = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=ridge / metrics["weight"],
        standardization=False,
    ).fit(training_df.withColumn("features", array_to_vector(F.col("features"))))
    return LinearFit(model.intercept, tuple(model.coefficients.toArray().tolist()))
