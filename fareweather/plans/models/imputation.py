"""Imputation of missing sensor temperatures.

Each estimate is the citywide temperature for the hour, plus the sensor's typical offset at that
time of day, plus its residual in the adjacent hours. Hours with no value from any sensor fall back
to the citywide daily cycle, plus an anomaly interpolated from the nearest hours with data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.values import finite_or_null, zero_if_null
from fareweather.operators.joins import materialize_lookup
from fareweather.operators.series import interpolate_from_neighbours
from fareweather.plans import grain
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables

# Smoothing prior: the number of observed hours at which an offset gets 50% weight.
_PRIOR_HOURS = 2
# Spike threshold in interquartile ranges (IQRs) from the median, and the minimum IQR in degrees.
_SPIKE_RANGES, _LEAST_RANGE = 5, 10


def impute_temperatures(series: DataFrame) -> DataFrame:
    """Add ``predicted_temp`` to a series with one row per ``sensor_id`` and ``time_id``.

    Trains only on the ``known`` column, excluding spikes. Predictions are null only if ``known``
    is entirely null.
    """
    series = materialize(series.withColumn("hour", clock.hour_of_day("time_id")))
    quartiles = series.approxQuantile("known", [0.25, 0.5, 0.75], 1e-3)
    q1, median, q3 = map(round, quartiles or (0, 0, 0))
    max_deviation = _SPIKE_RANGES * float(max(q3 - q1, _LEAST_RANGE))
    valid_temp = F.when(
        F.abs(F.col("known") - float(median)) <= max_deviation, F.col("known")
    )
    hourly = materialize(
        series.groupBy("time_id", "hour").agg(F.avg(valid_temp).alias("city"))
    )
    baseline = F.coalesce(F.avg("city"), F.lit(float(median) if quartiles else None))
    cycle = F.col("cycle")
    anomaly = interpolate_from_neighbours(F.col("city") - cycle, ["month"], "time_id")
    city_temps = (
        hourly.join(hourly.groupBy("hour").agg(baseline.alias("cycle")), "hour")
        .withColumn("month", clock.month_of("time_id"))
        .select(
            "time_id",
            F.coalesce("city", cycle + zero_if_null(anomaly)).alias("predicted_temp"),
        )
    )

    sensor_window = Window.partitionBy("sensor_id")
    predicted = F.col("predicted_temp")
    adjacent_window = sensor_window.orderBy("time_id").rangeBetween(-1, 1)
    imputed = series.join(materialize_lookup(city_temps), "time_id")
    for window in (
        sensor_window,
        Window.partitionBy("sensor_id", "hour"),
        adjacent_window,
    ):
        imputed = imputed.withColumn(
            "predicted_temp", predicted + _smoothed_mean(valid_temp - predicted, window)
        )
    return imputed.drop("hour")


def _smoothed_mean(value: Column, window: WindowSpec) -> Column:
    return zero_if_null(F.sum(value).over(window)) / (
        F.count(value).over(window) + _PRIOR_HOURS
    )


def temperature_imputation_model(
    spark: SparkSession, data_dir: str, holdout_interval: int = 10
) -> DataFrame:
    """Impute sensor-hours with no value, plus every nth value per sensor held out for testing."""
    readings = grain.filter_not_null(
        SourceTables(spark, data_dir).readings(), "sensor_id"
    )
    actual = F.col("actual_temp")
    running_count = F.count(actual).over(
        Window.partitionBy("sensor_id").orderBy("time_id")
    )
    series = (
        grain.filter_not_null(grain.with_reading_hour(readings), "time_id")
        .groupBy("sensor_id", "time_id")
        .agg(F.avg(finite_or_null("air_temp")).alias("actual_temp"))
        .withColumn("known", F.when(running_count % holdout_interval != 0, actual))
    )
    return (
        impute_temperatures(series)
        .filter(F.isnull("known"))
        .select("sensor_id", grain.hour_start(), "actual_temp", "predicted_temp")
    )
