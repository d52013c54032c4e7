"""Demand over time: hourly counts, weekly patterns, trends and surge detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.values import zero_if_null, sum_where
from fareweather.operators.columns import stack_variants, with_computed, explode_range
from fareweather.operators.ranks import with_running_total
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star.builders import build_trips, build_times_from_sources
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables


def hourly_trip_counts(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Count the fact table's pickups, dropoffs and passengers per hour of the time dimension."""
    tables = SourceTables(spark, data_dir)
    time_dim = build_times_from_sources(tables, period)
    passengers = sum_where(F.col("is_pickup"), "passenger_count")
    hourly_counts = (
        grain.unpivot_trip_endpoints(build_trips(tables.trips(), time_dim), "date_id")
        .groupBy(F.col("date_id").alias("time_id"))
        .agg(*grain.pickup_dropoff_aggs(), passengers.alias("passengers"))
    )
    count_cols = (
        zero_if_null(name).alias(name) for name in ("pickups", "dropoffs", "passengers")
    )
    all_hours = time_dim.times.join(hourly_counts, "time_id", "left")
    return all_hours.select(grain.hour_start(), "weekday", *count_cols)


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Compute mean pickups per service zone, weekday and hour."""
    tables = SourceTables(spark, data_dir)
    slot_keys = ["weekday", "hour"]
    time_dim = build_times_from_sources(tables, period)
    observed_hours = time_dim.times.groupBy(*slot_keys).agg(
        F.count("*").alias("observed_hours")
    )
    zones = grain.filter_not_null(tables.zones(), "service_zone")
    demand = (
        build_trips(tables.trips(), time_dim)
        .groupBy(F.col("pu_location_id").alias("location_id"), "pu_date_id")
        .count()
        .join(zones, "location_id")
        .withColumns(clock.calendar_parts("pu_date_id"))
        .groupBy("service_zone", *slot_keys)
        .agg(F.sum("count").alias("trips"))
    )
    zone_weekdays = explode_range(
        zones.select("service_zone").distinct(), "weekday", 1, 7
    )
    return (
        explode_range(zone_weekdays, "hour", 0, 23)
        .join(observed_hours, slot_keys)
        .join(demand, ["service_zone", *slot_keys], "left")
        .select(
            "service_zone",
            *slot_keys,
            "observed_hours",
            zero_if_null("trips").alias("trips"),
        )
        .withColumn("avg_trips", F.col("trips") / F.col("observed_hours"))
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net inflow of taxis per zone, with a running total that resets daily."""
    endpoints = grain.unpivot_trip_endpoints(
        SourceTables(spark, data_dir).trips(), "location_id", "date"
    )
    valid_endpoints = grain.filter_not_null(endpoints, "location_id")
    zone_day_window = Window.partitionBy(
        "location_id", clock.day_of("time_id")
    ).orderBy("time_id")
    net_inflow = F.col("dropoffs") - F.col("pickups")
    return grain.aggregate_trips_by_hour(
        valid_endpoints, ["location_id"], grain.pickup_dropoff_aggs(), time="date"
    ).select(
        "location_id",
        grain.hour_start(),
        "pickups",
        "dropoffs",
        net_inflow.alias("net_inflow"),
        F.sum(net_inflow).over(zone_day_window).alias("running_inflow"),
    )


def trips_in_progress(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Compute peak concurrent trips per hour, as a measure of the required fleet size.

    Uses a sweep line: regardless of duration, each trip emits +1 at its first minute and -1 after
    its last. The deltas are summed per minute, and their running total is the concurrent count.
    """
    period_minutes = period.hours * 60

    def to_clamped_minute_offset(time_col: str) -> Column:
        offset = clock.minutes_between(
            clock.hour_start(F.lit(period.first_hour)), time_col
        )
        return F.least(F.greatest(offset, F.lit(0)), F.lit(period_minutes))

    trips = grain.with_trip_times(SourceTables(spark, data_dir).trips())
    intervals = with_computed(
        trips.filter(F.col("pu_time") < F.col("do_time")),
        begins=to_clamped_minute_offset("pu_time"),
        ends=to_clamped_minute_offset("do_time"),
    ).filter(F.col("begins") < F.col("ends"))
    events = stack_variants(
        {"minute": "begins", "change": F.lit(1)},
        {"minute": "ends", "change": F.lit(-1)},
    )
    minute_spine = spark.range(period_minutes).select(
        F.col("id").alias("minute"), F.lit(0).alias("change")
    )
    deltas = materialize(
        intervals.select(events)
        .unionByName(minute_spine)
        .groupBy("minute")
        .agg(F.sum("change").alias("change"))
    )
    minute = F.col("minute")
    hour = F.floor(minute / 60)
    return (
        with_running_total(
            deltas.filter(minute < period_minutes), [], "minute", "change", bucket=hour
        )
        .groupBy(grain.hour_start(key=period.first_hour + hour))
        .agg(
            F.max("running").alias("peak_trips"),
            F.max_by(minute % 60, F.struct("running", -minute))
            .cast("int")
            .alias("peak_minute"),
            F.sum("running").alias("trip_minutes"),
        )
    )


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pickups per zone, with a seven-day moving average and week-over-week change."""
    zone_window = Window.partitionBy("location_id").orderBy(F.unix_date("day"))
    return (
        grain.zone_hour_pickups(SourceTables(spark, data_dir).trips())
        .groupBy("location_id", clock.day_of("time_id").alias("day"))
        .agg(F.sum("pickups").alias("pickups"))
        .withColumns(
            {
                "avg_7_days": F.sum("pickups").over(zone_window.rangeBetween(-6, 0))
                / 7,
                "week_ago": zero_if_null(
                    F.sum("pickups").over(zone_window.rangeBetween(-7, -7))
                ),
            }
        )
        .withColumn(
            "week_change",
            F.try_divide(F.col("pickups") - F.col("week_ago"), "week_ago"),
        )
    )


def demand_surges(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    surge_factor: int = 3,
    min_pickups: int = 3,
) -> DataFrame:
    """Return the hours in which a zone's pickups exceed ``surge_factor`` times its baseline.

    The baseline is the mean for that hour over the period's other days of the same type (weekday
    or weekend). The comparison uses integers to avoid floating-point error at the threshold.
    """
    pickups = F.col("pickups")
    slot_window = Window.partitionBy("location_id", clock.day_slot("time_id"))
    day_type_count = F.when(clock.is_weekend("time_id"), period.weekend_days).otherwise(
        period.days - period.weekend_days
    )
    return (
        grain.zone_hour_pickups(SourceTables(spark, data_dir).trips(), period)
        .withColumns(
            {
                "others": F.sum(pickups).over(slot_window) - pickups,
                "days": day_type_count - 1,
            }
        )
        .filter(
            (pickups >= min_pickups)
            & (pickups * F.col("days") > surge_factor * F.col("others"))
        )
        .select(
            "location_id",
            grain.hour_start(),
            "pickups",
            F.try_divide("others", "days").alias("baseline"),
        )
    )
