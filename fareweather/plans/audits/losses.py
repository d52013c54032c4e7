"""Audits of the rows that the star schema's inner joins silently drop or duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.values import all_of, zero_if_null, sum_where
from fareweather.operators.columns import with_computed
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star import builders
from fareweather.plans.star.hours import build_times
from fareweather.plans.star.staging import stage_trips
from fareweather.sources.tables import SourceTables


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours with no readings, with the pickups and dropoffs lost as a result.

    Only months with at least one reading are checked.
    """
    tables = SourceTables(spark, data_dir)
    expected_hours = F.sequence(
        clock.day_hour_key("month", F.lit(0)),
        clock.day_hour_key(F.last_day("month"), F.lit(23)),
    )
    gaps = (
        build_times(tables.readings(), None)
        .groupBy(clock.month_of("time_id").alias("month"))
        .agg(F.collect_list("time_id").alias("at_most_744_hours"))
        .select(
            F.explode(F.array_except(expected_hours, "at_most_744_hours")).alias(
                "time_id"
            )
        )
    )
    endpoints = grain.unpivot_trip_endpoints(tables.trips(), "date")
    hourly_counts = grain.aggregate_trips_by_hour(
        endpoints, [], grain.pickup_dropoff_aggs(), time="date"
    )
    count_cols = (zero_if_null(name).alias(name) for name in ("pickups", "dropoffs"))
    return gaps.join(hourly_counts, "time_id", "left").select(
        grain.hour_start(), *count_cols
    )


def trip_loss_audit(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Count the trips that the fact table keeps or drops, by file month and drop reason."""
    tables = SourceTables(spark, data_dir)
    time_dim = builders.build_times_from_sources(tables, period)
    trips = time_dim.key_trips(
        time_dim.key_trips(tables.trips(), "pu_date", "left"), "do_date", "left"
    )
    # Identify matched trips first, so that timestamps are parsed only for dropped trips.
    is_matched = F.isnotnull("pu_date_id") & F.isnotnull("do_date_id")
    trips = with_computed(
        trips,
        pu_time=F.when(~is_matched, clock.parse_minute("pu_date")),
        do_time=F.when(~is_matched, clock.parse_minute("do_date")),
    )
    outcome = (
        F.when(is_matched, "kept")
        .when(all_of(map(F.isnull, schemas.TRIP_FILE.names)), "empty_row")
        .when(F.isnull("pu_time"), "bad_pickup_time")
        .when(F.isnull("do_time"), "bad_dropoff_time")
        .when(~period.holds(clock.hour_key("pu_time")), "pickup_outside_period")
        .when(~period.holds(clock.hour_key("do_time")), "dropoff_outside_period")
        .when(F.isnull("pu_date_id"), "pickup_hour_missing")
        .otherwise("dropoff_hour_missing")
    )
    return trips.groupBy("file_month", outcome.alias("outcome")).agg(
        F.count("*").alias("trips"), grain.revenue()
    )


def year_blind_key_errors(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Count the trips that get the wrong hour key when the join ignores the year.

    Counts are grouped by actual pickup and dropoff month. A table keyed without the year loses
    these rows when it is rebuilt with exact keys.
    """
    tables = SourceTables(spark, data_dir)
    config = builders.StarConfig(period, year_blind=True)
    time_dim = builders.build_times_from_sources(tables, period)
    trips = stage_trips(tables.trips())
    key_matches = (
        clock.hour_key(time_col) == F.col(f"{time_col}_id")
        for time_col in ("pu_date", "do_date")
    )
    return (
        time_dim.key_trips_year_blind(trips, config.blind_month)
        .filter(~all_of(key_matches))
        .groupBy(
            clock.first_of_month("pu_date").alias("pickup_month"),
            clock.first_of_month("do_date").alias("dropoff_month"),
        )
        .agg(F.count("*").alias("trips"), grain.revenue())
    )


def reading_loss_audit(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Count the readings that the fact table drops, keeps and duplicates, per neighbourhood code.

    ``surplus_rows`` counts the duplicates from join fan-out, which occurs when a zone matches the
    same neighbourhood under several names.
    """
    tables = SourceTables(spark, data_dir)
    partial_counts = tables.readings().groupBy("nta_code", "date", "hour").count()
    conditions = {
        "readings": F.lit(True),
        "bad_time": F.isnull("time_id"),
        "outside_period": ~period.holds("time_id"),
        "in_period": period.holds("time_id"),
    }
    source_counts = (
        grain.with_reading_hour(partial_counts)
        .groupBy("nta_code")
        .agg(
            *(
                sum_where(condition, "count").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    match_counts = (
        builders.build_locations_from_sources(tables)
        .groupBy("nta_code")
        .agg(
            F.count_distinct("location_id").alias("zones"), F.count("*").alias("copies")
        )
    )
    in_period_count = F.col("in_period")
    zone_count = zero_if_null("zones")
    fan_out = zero_if_null("copies")
    matched_count = F.when(zone_count > 0, in_period_count).otherwise(0)
    return source_counts.join(match_counts, "nta_code", "left").select(
        "nta_code",
        "readings",
        "bad_time",
        "outside_period",
        (in_period_count - matched_count).alias("unlinked"),
        matched_count.alias("kept"),
        zone_count.alias("zones"),
        (matched_count * fan_out).alias("fact_rows"),
        (matched_count * (fan_out - zone_count)).alias("surplus_rows"),
    )
