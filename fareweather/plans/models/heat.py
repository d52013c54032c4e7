"""Models of the effect of temperature on demand, controlling for zone, hour and day type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.stats import varies
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans.models import curves
from fareweather.plans.weather.zone_hours import get_zone_hours_with_temperature
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables


def temperature_effect_model(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Estimate the change in pickups per degree for each borough, with its standard error.

    Uses least squares with a fixed effect per zone, hour of day and day type. The fixed effects
    cancel out of the within-group sums of squares, so two aggregations give the exact solution.
    """
    tables = SourceTables(spark, data_dir)
    borough_stats = (
        get_zone_hours_with_temperature(tables, period)
        .groupBy("location_id", clock.day_slot("time_id"))
        .agg(
            F.count("*").alias("zone_hours"),
            varies("avg_temp").alias("varies"),
            F.regr_sxx("pickups", "avg_temp").alias("xx"),
            F.regr_sxy("pickups", "avg_temp").alias("xy"),
            F.regr_syy("pickups", "avg_temp").alias("yy"),
        )
        .join(tables.zones(), "location_id")
        .groupBy("boro_name")
        .agg(
            F.count("*").alias("groups"),
            F.bool_or("varies").alias("varies"),
            *(F.sum(name).alias(name) for name in ("zone_hours", "xx", "xy", "yy")),
        )
    )
    slope = F.try_divide("xy", "xx")
    degrees_of_freedom = F.col("zone_hours") - F.col("groups") - 1
    residual_sum_squares = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0))
    std_error = F.sqrt(
        F.try_divide(residual_sum_squares, degrees_of_freedom * F.col("xx"))
    )
    return borough_stats.select(
        "boro_name",
        "zone_hours",
        F.when(F.col("varies"), slope).alias("pickups_per_degree"),
        F.when(F.col("varies") & (degrees_of_freedom > 0), std_error).alias(
            "std_error"
        ),
    )


def fit_response_curves(zone_hours: DataFrame, warming: float) -> DataFrame:
    """Fit each zone's temperature response curve from its hourly ``pickups`` and ``avg_temp``."""
    features = materialize(
        zone_hours.withColumns(
            {"slot": clock.day_slot("time_id"), "seen": F.col("pickups")}
        )
    )
    knots = curves.Knots.spanning(features)
    features = features.withColumn(
        "usual", F.avg("seen").over(curves.comparable_hours_window())
    )
    features = materialize(curves.with_ramp_features(features, knots))

    baseline = F.col("usual")
    current_lift, warmer_lift, knot_lift = (
        curves.demand_lift(knots.ramps(column))
        for column in ("avg_temp", "warmer_temp", "temperature")
    )
    zone_knots = (
        features.withColumn("warmer_temp", F.col("avg_temp") + warming)
        .join(curves.fit_slopes(features), "location_id")
        .groupBy("location_id", "slopes")
        .agg(
            F.count("*").alias("hours"),
            F.sum("pickups").alias("pickups"),
            F.sum(
                baseline * F.greatest(1 + warmer_lift - current_lift, F.lit(0))
            ).alias("pickups_if_warmer"),
            F.try_divide(F.sum(baseline * current_lift), F.sum(baseline)).alias(
                "mean_lift"
            ),
            F.min("avg_temp").alias("coldest"),
            F.max("avg_temp").alias("warmest"),
        )
        .withColumn("temperature", F.explode(F.lit(list(knots.points))))
    )
    response = F.greatest(1 + knot_lift - F.col("mean_lift"), F.lit(0))
    return zone_knots.select(
        "location_id",
        "temperature",
        F.col("temperature")
        .between(F.col("coldest"), F.col("warmest"))
        .alias("observed"),
        F.when(F.col("pickups") > 0, response).alias("response"),
        (response * F.col("pickups") / F.col("hours")).alias("pickups_per_hour"),
        "hours",
        "pickups",
        F.lit(float(warming)).alias("warming"),
        "pickups_if_warmer",
    )


def temperature_response_curve(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    warming: float = 5.0,
) -> DataFrame:
    """Fit each zone's non-linear temperature response and estimate demand in a warming scenario.

    Returns one row per zone and knot ``temperature``. ``response`` is demand at the knot relative
    to the zone's average, and ``observed`` flags knots within the zone's temperature range.
    ``pickups_if_warmer`` estimates the zone's ``pickups`` with each hour ``warming`` degrees warmer.
    """
    return fit_response_curves(
        get_zone_hours_with_temperature(SourceTables(spark, data_dir), period), warming
    )
