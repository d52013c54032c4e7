"""Streaming aggregations with one state row per zone-hour, window, sensor or day, never per event.

Each function streams from the source tables in ``data_dir`` and maintains a table under ``output``.
It stops after processing all available data, unless ``every`` sets a trigger interval such as
``"5 minutes"``. Other sessions can read the table with ``read_current(spark, f"{output}/table")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.values import is_finite, missing_cells, zero_if_null
from fareweather.operators.columns import union_all
from fareweather.operators.joins import materialize_lookup
from fareweather.plans import grain
from fareweather.plans.star.builders import build_links_from_sources
from fareweather.sources.tables import SourceTables
from fareweather.streaming.sinks import upsert_aggregates_job, resolve_stream_folder

_ZONE_HOUR_KEY = ("location_id", "hour_start")
_LATE_AFTER_HOURS = 48


def stream_hourly_zone_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain pickup, passenger and revenue totals per zone and hour, including late trips."""
    demand_df = (
        grain.filter_valid_pickup_times(
            grain.key_by_pickup_zone(SourceTables(spark, data_dir).trip_stream())
        )
        .groupBy(*grain.ZONE_HOUR_KEY)
        .agg(
            F.count("*").alias("pickups"),
            zero_if_null(F.sum("passenger_count")).alias("passengers"),
            grain.revenue(),
        )
        .select("location_id", grain.hour_start(), "pickups", "passengers", "revenue")
    )
    month = clock.first_of_month("hour_start")
    return upsert_aggregates_job(
        demand_df, resolve_stream_folder(spark, output), _ZONE_HOUR_KEY, month
    ).run(every)


def stream_demand_weather_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Combine the trip and reading streams by zone and hour, regardless of arrival order.

    A stream-stream join would keep every row in state indefinitely and fan out trips by readings.
    The streams are unioned and aggregated instead; a zone-hour is written once it appears in both.
    """
    tables = SourceTables(spark, data_dir)
    trips_df = grain.filter_valid_pickup_times(
        grain.key_by_pickup_zone(tables.trip_stream())
    ).select(*grain.ZONE_HOUR_KEY)
    readings_df = (
        grain.filter_valid_readings(tables.reading_stream())
        .join(materialize_lookup(build_links_from_sources(tables)), "nta_code")
        .select(*grain.ZONE_HOUR_KEY, "air_temp")
    )
    demand_weather_df = (
        union_all([trips_df, readings_df])
        .groupBy(*grain.ZONE_HOUR_KEY)
        .agg(
            F.count_if(F.isnull("air_temp")).alias("pickups"),
            F.count("air_temp").alias("readings"),
            F.avg("air_temp").alias("avg_temp"),
        )
        .filter((F.col("pickups") > 0) & (F.col("readings") > 0))
        .select("location_id", grain.hour_start(), "pickups", "readings", "avg_temp")
    )
    month = clock.first_of_month("hour_start")
    return upsert_aggregates_job(
        demand_weather_df, resolve_stream_folder(spark, output), _ZONE_HOUR_KEY, month
    ).run(every)


def stream_sliding_temperature(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain temperature statistics per neighbourhood in 24-hour windows sliding by 6 hours."""
    windowed_df = (
        grain.filter_valid_readings(
            SourceTables(spark, data_dir).reading_stream(), "nta_code"
        )
        .select("nta_code", "air_temp", grain.hour_start())
        .groupBy("nta_code", F.window("hour_start", "24 hours", "6 hours"))
        .agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.count("*").alias("readings"),
            F.avg("air_temp").alias("avg_temp"),
            F.min("air_temp").alias("min_temp"),
            F.max("air_temp").alias("max_temp"),
        )
        .drop("window")
    )
    keys = ["nta_code", "window_start"]
    month = clock.first_of_month("window_start")
    return upsert_aggregates_job(
        windowed_df, resolve_stream_folder(spark, output), keys, month
    ).run(every)


def stream_sensor_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a status row per sensor with its latest temperature and invalid reading count.

    The latest reading is the maximum by hour, delivery time and temperature, so the result is
    independent of arrival order.
    """
    readings_df = grain.filter_not_null(
        SourceTables(spark, data_dir).reading_stream(), "sensor_id"
    )
    valid_hour = F.when(is_finite("air_temp"), F.col("time_id"))
    sort_key = F.when(
        valid_hour.isNotNull(), F.struct("time_id", "delivered_at", "air_temp")
    )
    status_df = (
        grain.with_reading_hour(readings_df)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(valid_hour.isNull()).alias("unusable"),
            grain.hour_start("first_hour", F.min(valid_hour)),
            grain.hour_start("last_hour", F.max(valid_hour)),
            F.max(sort_key)["air_temp"].alias("last_temp"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    return upsert_aggregates_job(
        status_df, resolve_stream_folder(spark, output), ["sensor_id"]
    ).run(every)


def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Check readings for missing values, invalid timestamps and late arrivals per delivery day."""
    is_late = F.col("delivered_at") > clock.hour_start(
        F.col("time_id") + _LATE_AFTER_HOURS
    )
    daily_metrics_df = (
        grain.with_reading_hour(SourceTables(spark, data_dir).reading_stream())
        .groupBy(F.col("delivered_at").cast("date").alias("delivery_day"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(missing_cells(schemas.READING_FILE)).alias("missing_cells"),
            F.count_if(F.isnull("time_id")).alias("bad_time"),
            F.count_if(is_late).alias("late"),
        )
        .withColumn("passed", (F.col("missing_cells") == 0) & (F.col("bad_time") == 0))
    )
    year = F.year("delivery_day")
    return upsert_aggregates_job(
        daily_metrics_df, resolve_stream_folder(spark, output), ["delivery_day"], year
    ).run(every)
