"""Zone-hour and trip-level tables enriched with temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions.values import zero_if_null
from fareweather.operators.columns import explode_range
from fareweather.operators.joins import materialize_lookup
from fareweather.operators.series import forward_fill
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star.builders import build_links_from_sources
from fareweather.sources.scratch import materialize, new_scratch_path
from fareweather.sources.tables import SourceTables


def get_zone_temperatures(
    tables: SourceTables, period: Period | None = None
) -> DataFrame:
    """Return ``avg_temp`` and ``readings`` for each zone-hour that has a temperature."""
    return grain.average_temperature_by_zone_hour(
        tables.readings(), build_links_from_sources(tables), period
    )


def get_zone_hours_with_temperature(tables: SourceTables, period: Period) -> DataFrame:
    """Return the period's zone-hours that have a temperature, with ``pickups`` (0 if none)."""
    return grain.with_pickup_counts(
        get_zone_temperatures(tables, period), tables.trips(), period
    )


def zone_hour_demand_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pickups, revenue and temperature for every zone-hour that has any of them."""
    tables = SourceTables(spark, data_dir)
    zone_hours = (
        get_zone_temperatures(tables)
        .join(
            grain.zone_hour_pickups(tables.trips()), list(grain.ZONE_HOUR_KEY), "full"
        )
        .select(
            "location_id",
            grain.hour_start(),
            "avg_temp",
            zero_if_null("readings").alias("readings"),
            zero_if_null("pickups").alias("pickups"),
            "revenue",
        )
    )
    path = f"{output or new_scratch_path(spark, 'marts')}/zone_hours"
    zone_hours.write.parquet(path, mode="overwrite")
    return spark.read.schema(zone_hours.schema).parquet(path)


def zone_temperature_fill(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Return zone temperatures per observed hour, falling back to borough, then city averages."""
    tables = SourceTables(spark, data_dir)
    area_columns = ["nta_code", "boro_name"]
    hourly_totals = materialize(
        grain.aggregate_readings_by_hour(
            tables.readings(), area_columns, grain.temperature_partial_aggs(), period
        )
    )

    def estimate_temperatures(
        source: str, df: DataFrame, *group_keys: str
    ) -> DataFrame:
        estimate = F.struct(F.lit(source).alias("source"), "avg_temp", "readings")
        return (
            df.groupBy(*group_keys, "time_id")
            .agg(*grain.temperature_rollup_aggs())
            .select(
                *group_keys,
                "time_id",
                F.when(F.col("readings") > 0, estimate).alias(source),
            )
        )

    zone_estimates = estimate_temperatures(
        "zone",
        hourly_totals.join(build_links_from_sources(tables), "nta_code"),
        "location_id",
    )
    best_estimate = F.coalesce("zone", "borough", "city")
    return (
        explode_range(tables.zones(), "time_id", period.first_hour, period.last_hour)
        .join(estimate_temperatures("city", hourly_totals), "time_id")
        .join(
            estimate_temperatures("borough", hourly_totals, "boro_name"),
            ["boro_name", "time_id"],
            "left",
        )
        .join(zone_estimates, list(grain.ZONE_HOUR_KEY), "left")
        .select(
            "location_id",
            grain.hour_start(),
            F.coalesce(best_estimate.source, F.lit("none")).alias("source"),
            best_estimate.avg_temp.alias("avg_temp"),
            zero_if_null(best_estimate.readings).alias("readings"),
        )
    )


def trip_pickup_temperature(
    spark: SparkSession, data_dir: str, max_age_hours: int = 3
) -> DataFrame:
    """Enrich each trip with its pickup zone's latest temperature, at most ``max_age_hours`` old.

    The as-of lookup is precomputed on the small zone-hour table, so trips need only an equi-join.
    """
    tables = SourceTables(spark, data_dir)
    filled_temperatures = forward_fill(
        get_zone_temperatures(tables), ["location_id"], "time_id", hours=max_age_hours
    )
    lookup = filled_temperatures.select(
        F.col("location_id").alias("pu_location_id"), "time_id", "known_at", "avg_temp"
    )
    return (
        grain.filter_valid_pickup_times(tables.trips())
        .join(materialize_lookup(lookup), ["pu_location_id", "time_id"], "left")
        .select(
            "pu_time",
            *grain.ROUTE_KEY,
            "total_amount",
            grain.hour_start("temp_hour", "known_at"),
            "avg_temp",
        )
    )
