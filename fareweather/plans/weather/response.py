"""Analyses of how trip volume and characteristics vary with temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions import stats
from fareweather.functions.values import (
    round_for_comparison,
    finite_or_null,
    is_finite,
    zero_if_null,
    sum_where,
)
from fareweather.operators.columns import explode_range
from fareweather.operators.series import assign_run_ids
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star.builders import build_trips_from_sources
from fareweather.plans.weather.zone_hours import (
    get_zone_hours_with_temperature,
    get_zone_temperatures,
)
from fareweather.sources.tables import SourceTables

_SHORT_TRIP_MILES = 1


def trips_by_temperature_band(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Compute average pickups per zone-hour for each five-degree temperature band.

    Zone-hours with a temperature but no trips are included to avoid inflating the average.
    """
    tables = SourceTables(spark, data_dir)
    demand = (
        build_trips_from_sources(tables, period)
        .groupBy(
            F.col("pu_location_id").alias("location_id"),
            F.col("pu_date_id").alias("time_id"),
        )
        .agg(F.count("*").alias("trips"))
    )
    return (
        get_zone_temperatures(tables, period)
        .join(demand, list(grain.ZONE_HOUR_KEY), "left")
        .groupBy(stats.temperature_band("avg_temp").alias("band"))
        .agg(
            F.count("*").alias("zone_hours"),
            zero_if_null(F.sum("trips")).alias("trips"),
        )
        .withColumn("trips_per_zone_hour", F.col("trips") / F.col("zone_hours"))
    )


def demand_temperature_correlation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Compute each zone's correlation and regression slope of hourly pickups on temperature."""
    return (
        get_zone_hours_with_temperature(SourceTables(spark, data_dir), period)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("hours"),
            F.avg("avg_temp").alias("mean_temp"),
            F.avg("pickups").alias("mean_pickups"),
            stats.slope("pickups", "avg_temp").alias("slope"),
            stats.correlation("pickups", "avg_temp").alias("correlation"),
        )
    )


def lagged_temperature_correlation(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    max_lag_hours: int = 24,
) -> DataFrame:
    """Correlate each borough's temperature with its pickups 0 to ``max_lag_hours`` hours later."""
    tables = SourceTables(spark, data_dir)
    demand = (
        grain.zone_hour_pickups(tables.trips(), period)
        .join(tables.zones(), "location_id")
        .groupBy("boro_name", "time_id")
        .agg(F.sum("pickups").alias("pickups"))
    )
    temperatures = grain.average_temperature_by_area(
        tables.readings(), "boro_name", period=period
    )
    return (
        explode_range(temperatures, "lag_hours", 0, max_lag_hours)
        .withColumn("time_id", F.col("time_id") + F.col("lag_hours"))
        .filter(period.holds("time_id"))
        .join(demand, ["boro_name", "time_id"], "left")
        .groupBy("boro_name", "lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            stats.correlation(zero_if_null("pickups"), "air_temp").alias("correlation"),
        )
    )


def trip_traits_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, short-trip share, passenger count and tip rate by temperature band."""
    tables = SourceTables(spark, data_dir)
    distance = F.when(finite_or_null("trip_distance") > 0, F.col("trip_distance"))
    has_valid_fare_and_tip = (finite_or_null("fare_amount") > 0) & is_finite(
        "tip_amount"
    )
    partial_aggs = [
        F.count("*").alias("trips"),
        F.count(distance).alias("moved"),
        F.sum(distance).alias("miles"),
        F.count_if(distance < _SHORT_TRIP_MILES).alias("short"),
        F.count("passenger_count").alias("counted"),
        F.sum("passenger_count").alias("riders"),
        sum_where(has_valid_fare_and_tip, "tip_amount").alias("tips"),
        sum_where(has_valid_fare_and_tip, "fare_amount").alias("fares"),
    ]
    return (
        grain.aggregate_trips_by_hour(
            grain.key_by_pickup_zone(tables.trips()), ["location_id"], partial_aggs
        )
        .join(get_zone_temperatures(tables), list(grain.ZONE_HOUR_KEY))
        .groupBy(stats.temperature_band("avg_temp").alias("band"))
        .agg(
            F.sum("trips").alias("trips"),
            F.try_divide(F.sum("miles"), F.sum("moved")).alias("avg_distance"),
            F.try_divide(F.sum("short"), F.sum("moved")).alias("short_share"),
            F.try_divide(F.sum("riders"), F.sum("counted")).alias("avg_passengers"),
            F.try_divide(F.sum("tips"), F.sum("fares")).alias("tip_rate"),
        )
    )


def hot_spell_demand(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    hot_threshold: float = stats.HOT_THRESHOLD,
    min_hours: int = 3,
) -> DataFrame:
    """Find each zone's runs of consecutive hot hours and count the pickups in each run."""
    zone_hours = get_zone_hours_with_temperature(SourceTables(spark, data_dir), period)
    return (
        assign_run_ids(
            zone_hours.filter(round_for_comparison("avg_temp") >= hot_threshold),
            ["location_id"],
            "time_id",
        )
        .groupBy("location_id", "run")
        .agg(
            grain.hour_start("spell_start", F.min("time_id")),
            grain.hour_start("spell_end", F.max("time_id")),
            F.count("*").alias("hours"),
            F.max("avg_temp").alias("peak_temp"),
            F.sum("pickups").alias("pickups"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("run")
    )
