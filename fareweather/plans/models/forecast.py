"""Hourly pickup forecast per zone, backtested on the last days of a period.

The model is multiplicative: citywide baseline for the time of day, zone level, zone daily profile
and temperature effect. Each zone factor is a ratio of observed to expected pickups with a prior
added to both, so low-volume zones shrink towards the citywide profile.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.values import zero_if_null
from fareweather.operators.columns import explode_range
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.models import curves
from fareweather.plans.weather.zone_hours import get_zone_temperatures
from fareweather.sources.scratch import materialize, materialize_with_metrics
from fareweather.sources.tables import SourceTables

_log = logging.getLogger(__name__)

TEST_DAYS = 7
# Smoothing priors, coarse to fine: the expected pickups at which a zone's data gets 50% weight.
_PRIORS = {
    ("location_id",): 0.5,
    ("location_id", "hour"): 10.0,
    ("location_id", "slot"): 50.0,
}
_MODELS = ("zone_mean", "without_temperature", "with_temperature")


def build_zone_hour_grid(tables: SourceTables, period: Period) -> DataFrame:
    """Return ``pickups`` and a nullable ``avg_temp`` for every zone and hour of the period."""
    zones = tables.zones().select("location_id").repartition("location_id")
    zone_hours = explode_range(zones, "time_id", period.first_hour, period.last_hour)
    grid = zone_hours.join(
        get_zone_temperatures(tables, period), list(grain.ZONE_HOUR_KEY), "left"
    )
    return grain.with_pickup_counts(grid.drop("readings"), tables.trips(), period)


def forecast(grid: DataFrame, first_test_hour: int) -> DataFrame:
    """Train on the hours before ``first_test_hour`` and predict the rest with three models.

    The predictions are ``zone_mean``, ``without_temperature`` and ``with_temperature``. To prevent
    leakage, the models read pickups only through ``seen``, which is null for the test hours.
    """
    zone_hours, train_metrics = materialize_with_metrics(
        grid.withColumns(
            {
                "seen": F.when(F.col("time_id") < first_test_hour, F.col("pickups")),
                "hour": clock.hour_of_day("time_id"),
                "slot": clock.day_slot("time_id"),
            }
        ),
        mean=zero_if_null(F.avg("seen")),
    )
    knots = curves.Knots.spanning(zone_hours)
    city_baseline = zone_hours.groupBy("slot").agg(F.avg("seen").alias("usual"))
    city_temps = zone_hours.groupBy("time_id").agg(
        F.median("avg_temp").alias("city_temp")
    )
    zone_hours = (
        zone_hours.join(city_baseline.fillna({"usual": train_metrics["mean"]}), "slot")
        .join(city_temps, "time_id")
        .withColumn("avg_temp", F.coalesce("avg_temp", "city_temp"))
    )
    for keys, prior in _PRIORS.items():
        zone_hours = zone_hours.withColumn(
            "usual", F.col("usual") * _observed_to_expected_ratio(keys, prior)
        )
    zone_hours = materialize(
        curves.with_ramp_features(zone_hours, knots)
        .withColumn("zone_mean", F.avg("seen").over(Window.partitionBy("location_id")))
        .drop("hour", "slot", "avg_temp", "city_temp")
    )
    temperature_factor = F.greatest(
        1 + curves.demand_lift(curves.RAMP_COLUMNS), F.lit(0)
    )
    return (
        zone_hours.filter(F.col("time_id") >= first_test_hour)
        .join(curves.fit_slopes(zone_hours), "location_id")
        .select(
            *grain.ZONE_HOUR_KEY,
            "pickups",
            "zone_mean",
            F.col("usual").alias("without_temperature"),
            (F.col("usual") * temperature_factor).alias("with_temperature"),
        )
    )


def _observed_to_expected_ratio(keys: tuple[str, ...], prior: float) -> Column:
    window = Window.partitionBy(*keys)
    expected = F.sum(F.when(F.isnotnull("seen"), F.col("usual"))).over(window)
    return (zero_if_null(F.sum("seen").over(window)) + prior) / (
        zero_if_null(expected) + prior
    )


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_col) - F.col("pickups")) ** 2))


def _run_backtest(tables: SourceTables, period: Period, test_days: int) -> DataFrame:
    if not 0 < test_days < period.days:
        raise ValueError(
            f"cannot hold out {test_days} of the period's {period.days} days"
        )
    return forecast(
        build_zone_hour_grid(tables, period), period.last_hour + 1 - 24 * test_days
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Predict hourly pickups per zone for the period's last ``test_days`` from the earlier days.

    Logs the test RMSE of each model, including those with and without temperature.
    """
    predictions, rmse_by_model = materialize_with_metrics(
        _run_backtest(SourceTables(spark, data_dir), period, test_days),
        **{model: _rmse(model) for model in _MODELS},
    )
    _log.info("root mean squared test error of the demand forecast: %s", rmse_by_model)
    return predictions.select(
        "location_id",
        grain.hour_start(),
        "pickups",
        F.col("with_temperature").alias("predicted"),
    )


def demand_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Compare test RMSE and MAE with temperature, without it and for the zone-mean baseline."""
    return (
        _run_backtest(SourceTables(spark, data_dir), period, test_days)
        .unpivot("pickups", list(_MODELS), "model", "predicted")
        .groupBy("model")
        .agg(
            F.count("*").alias("zone_hours"),
            _rmse("predicted").alias("rmse"),
            F.avg(F.abs(F.col("predicted") - F.col("pickups"))).alias("mae"),
        )
    )
