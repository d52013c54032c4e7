"""Per-sensor detection of outages, stuck values, outliers and relocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather.functions.values import round_for_comparison
from fareweather.operators import ranks, series
from fareweather.operators.joins import materialize_lookup
from fareweather.plans import grain
from fareweather.sources.scratch import materialize, release
from fareweather.sources.tables import SourceTables

_SENSOR_KEY = ["sensor_id"]


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sensor's outages: consecutive missing hours between two valid readings."""
    valid_readings = grain.filter_valid_readings(
        SourceTables(spark, data_dir).readings(), "sensor_id"
    )
    sensor_hours = valid_readings.select("sensor_id", "time_id").distinct()
    return series.find_gaps(sensor_hours, _SENSOR_KEY, "time_id").select(
        "sensor_id",
        grain.hour_start("gap_start", "first_absent"),
        grain.hour_start("gap_end", "last_absent"),
        (F.col("last_absent") - F.col("first_absent") + 1).alias("gap_hours"),
    )


def sensor_stuck_runs(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Find runs of consecutive hours in which a sensor reports an identical temperature."""
    return find_stuck_runs(SourceTables(spark, data_dir).readings(), min_hours)


def find_stuck_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return each sensor's runs of at least ``min_hours`` with the same hourly max temperature."""
    hourly = (
        grain.filter_valid_readings(readings, "sensor_id")
        .groupBy("sensor_id", "time_id")
        .agg(F.max("air_temp").alias("air_temp"))
    )
    return (
        series.assign_run_ids(hourly, _SENSOR_KEY, "time_id", same=["air_temp"])
        .groupBy("sensor_id", "run")
        .agg(
            grain.hour_start("run_start", F.min("time_id")),
            grain.hour_start("run_end", F.max("time_id")),
            F.count("*").alias("hours"),
            F.max("air_temp").alias("air_temp"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("run")
    )


def sensor_peer_outliers(
    spark: SparkSession, data_dir: str, max_deviation: float = 8.0, min_sensors: int = 3
) -> DataFrame:
    """Flag sensors far from the exact median of their neighbourhood's sensors in the same hour."""
    return find_peer_outliers(
        SourceTables(spark, data_dir).readings(), max_deviation, min_sensors
    )


def find_peer_outliers(
    readings: DataFrame, max_deviation: float = 8.0, min_sensors: int = 3
) -> DataFrame:
    """Return sensors more than ``max_deviation`` degrees from their neighbourhood's hourly median.

    Only groups with at least ``min_sensors`` and a range above ``max_deviation`` can contain an
    outlier. Their medians come from a cumulative histogram computed in one-degree buckets, which
    avoids shuffling all of a group's sensors to a single task.
    """
    group_keys = ["nta_code", "time_id"]
    sensor_hours = materialize(
        grain.average_temperature_by_sensor(readings, "nta_code")
    )
    is_candidate = (F.count("*") >= min_sensors) & (
        F.max("air_temp") - F.min("air_temp") > max_deviation
    )
    candidate_groups = (
        sensor_hours.groupBy(*group_keys)
        .agg(is_candidate.alias("wide"))
        .filter("wide")
        .select(*group_keys)
    )
    candidates = materialize(
        sensor_hours.join(materialize_lookup(candidate_groups), group_keys)
    )
    release(sensor_hours)
    histogram = candidates.groupBy(*group_keys, "air_temp").count()
    median = ranks.median("air_temp")
    outlier_groups = (
        ranks.with_running_total(
            histogram, group_keys, "air_temp", "count", bucket=F.floor("air_temp")
        )
        .groupBy(*group_keys)
        .agg(
            median.alias("median_temp"),
            F.sum("count").alias("sensors"),
            F.greatest(F.max("air_temp") - median, median - F.min("air_temp")).alias(
                "reach"
            ),
        )
        .filter(
            (F.col("sensors") >= min_sensors)
            & (round_for_comparison("reach") > max_deviation)
        )
    )
    return (
        candidates.join(materialize_lookup(outlier_groups), group_keys)
        .select(
            "nta_code",
            grain.hour_start(),
            "sensor_id",
            F.col("air_temp").alias("sensor_temp"),
            "median_temp",
            (F.col("air_temp") - F.col("median_temp")).alias("deviation"),
            "sensors",
        )
        .filter(round_for_comparison(F.abs("deviation")) > max_deviation)
    )


def sensor_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sensor's neighbourhood history as SCD Type 2 validity periods.

    ``valid_to`` is the start of the next period, and null for the current one.
    """
    readings = grain.filter_not_null(
        SourceTables(spark, data_dir).readings(), *_SENSOR_KEY, "nta_code"
    )
    placements = (
        grain.filter_not_null(grain.with_reading_hour(readings), "time_id")
        .groupBy("sensor_id", "time_id")
        .agg(F.min("nta_code").alias("nta_code"))
    )
    next_start = F.lead("since").over(Window.partitionBy("sensor_id").orderBy("since"))
    return (
        series.assign_run_ids(
            placements, _SENSOR_KEY, "time_id", same=["nta_code"], max_step=None
        )
        .groupBy("sensor_id", "run", "nta_code")
        .agg(F.min("time_id").alias("since"), F.count("*").alias("hours"))
        .select(
            "sensor_id",
            grain.hour_start("valid_from", "since"),
            grain.hour_start("valid_to", next_start),
            "nta_code",
            "hours",
        )
    )


def sensor_gap_interpolation(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each sensor to an hourly series, filling short gaps by linear interpolation."""
    hourly = grain.average_temperature_by_sensor(
        SourceTables(spark, data_dir).readings()
    )
    filled = series.interpolate(
        hourly, _SENSOR_KEY, "time_id", "air_temp", longest_gap=max_gap_hours
    )
    return filled.select("sensor_id", grain.hour_start(), "air_temp", "interpolated")
