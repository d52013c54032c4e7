"""Helpers that aggregate raw rows to the grains shared across reports.

The two fact tables are always aggregated before they are joined. A row-level join would fan out,
and map-side aggregation reduces a skewed zone or sensor to one row per hour before any shuffle.

Timestamp parsing is the most expensive part of a scan. Where many rows share an hour, they are
pre-aggregated by the raw hour string, so parsing runs only once per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.values import all_of, finite_or_null, is_finite, zero_if_null
from fareweather.operators.columns import stack_variants, with_computed
from fareweather.period import Period

ROUTE_KEY = ("pu_location_id", "do_location_id")
ZONE_HOUR_KEY = ("location_id", "time_id")


def revenue() -> Column:
    """Return an aggregate that sums finite trip totals, yielding null if there are none."""
    return F.sum(finite_or_null("total_amount")).alias("revenue")


def pickup_dropoff_aggs() -> list[Column]:
    """Return ``pickups`` and ``dropoffs`` aggregates for ``unpivot_trip_endpoints`` output."""
    is_pickup = F.col("is_pickup")
    return [
        F.count_if(is_pickup).alias("pickups"),
        F.count_if(~is_pickup).alias("dropoffs"),
    ]


def temperature_partial_aggs() -> list[Column]:
    """Return partial aggregates ``temp_sum`` and ``readings``, which roll up to exact means."""
    temperature = finite_or_null("air_temp")
    return [
        F.sum(temperature).alias("temp_sum"),
        F.count(temperature).alias("readings"),
    ]


def temperature_rollup_aggs() -> list[Column]:
    """Return ``avg_temp`` and ``readings`` aggregates for ``temperature_partial_aggs`` output."""
    return [
        F.try_divide(F.sum("temp_sum"), F.sum("readings")).alias("avg_temp"),
        F.sum("readings").alias("readings"),
    ]


def hour_start(name: str = "hour_start", key: str | Column = "time_id") -> Column:
    """Return the start timestamp of an hour key, aliased as ``name``."""
    return clock.hour_start(key).alias(name)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_of(map(F.isnotnull, columns)))


def filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Keep rows whose ``time_id`` is in the period, or is non-null if no period is given."""
    return df.filter(period.holds("time_id") if period else F.isnotnull("time_id"))


def filter_valid_pickup_times(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid pickup time, adding ``pu_time`` and its hour key ``time_id``."""
    parsed_trips = with_computed(trips, pu_time=clock.parse_minute("pu_date"))
    return with_computed(
        filter_not_null(parsed_trips, "pu_time"), time_id=clock.hour_key("pu_time")
    )


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add ``pu_time``, ``do_time`` and the ``minutes`` between them, null where invalid."""
    return with_computed(
        trips,
        pu_time=clock.parse_minute("pu_date"),
        do_time=clock.parse_minute("do_date"),
    ).withColumn("minutes", clock.minutes_between("pu_time", "do_time"))


def key_by_pickup_zone(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-null ``pu_location_id`` and rename it to ``location_id``."""
    return filter_not_null(trips, "pu_location_id").withColumnRenamed(
        "pu_location_id", "location_id"
    )


def unpivot_trip_endpoints(trips: DataFrame, *suffixes: str) -> DataFrame:
    """Unpivot each trip into a pickup row and a dropoff row, distinguished by ``is_pickup``.

    Each suffix becomes a column holding the corresponding ``pu_`` or ``do_`` value.
    """
    endpoints = (
        {
            "is_pickup": F.lit(prefix == "pu"),
            **{suffix: f"{prefix}_{suffix}" for suffix in suffixes},
        }
        for prefix in ("pu", "do")
    )
    return trips.select("*", stack_variants(*endpoints))


def with_reading_hour(readings: DataFrame) -> DataFrame:
    """Add ``time_id``, null unless the reading has a valid date and an hour from 0 to 23."""
    return with_computed(
        readings, time_id=clock.day_hour_key(clock.parse_day("date"), "hour")
    )


def filter_valid_readings(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep readings with a valid hour, a finite temperature and no nulls in ``required_cols``."""
    return filter_not_null(
        with_reading_hour(_filter_valid_temperatures(readings, *required_cols)),
        "time_id",
    )


def _filter_valid_temperatures(readings: DataFrame, *required_cols: str) -> DataFrame:
    return filter_not_null(readings, *required_cols).filter(is_finite("air_temp"))


def aggregate_trips_by_hour(
    trips: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    period: Period | None = None,
    time: str = "pu_date",
) -> DataFrame:
    """Aggregate trips by ``keys`` and ``time_id``, the hour key of the ``time`` column.

    ``aggs`` must be aliased counts or sums. Trips with an invalid ``time`` are dropped.
    """
    partial_sums = trips.groupBy(
        *keys, clock.extract_hour_prefix(time).alias("_spelling")
    ).agg(*aggs)
    keyed_sums = with_computed(
        partial_sums,
        _start=clock.parse_hour_prefix("_spelling"),
        time_id=clock.hour_key("_start"),
    )
    return _merge_partial_sums(
        keyed_sums, keys, partial_sums.columns[-len(aggs) :], period
    )


def aggregate_readings_by_hour(
    readings: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    period: Period | None = None,
) -> DataFrame:
    """Aggregate readings by ``keys`` and ``time_id``.

    ``aggs`` must be aliased counts or sums. Readings with an invalid date or hour are dropped.
    """
    partial_sums = readings.groupBy(*keys, "date", "hour").agg(*aggs)
    return _merge_partial_sums(
        with_reading_hour(partial_sums),
        keys,
        partial_sums.columns[-len(aggs) :],
        period,
    )


def _merge_partial_sums(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], period: Period | None
) -> DataFrame:
    grouped = filter_by_period(df, period).groupBy(*keys, "time_id")
    return grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))


def average_temperature_by_area(
    readings: DataFrame, *area_cols: str, period: Period | None = None
) -> DataFrame:
    """Average finite ``air_temp`` values by ``area_cols`` and ``time_id``, dropping null keys."""
    hourly_sums = aggregate_readings_by_hour(
        _filter_valid_temperatures(readings, *area_cols),
        area_cols,
        temperature_partial_aggs(),
        period,
    )
    return hourly_sums.select(
        *area_cols, "time_id", (F.col("temp_sum") / F.col("readings")).alias("air_temp")
    )


def average_temperature_by_sensor(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Average finite ``air_temp`` values by ``sensor_id``, ``extra_keys`` and ``time_id``."""
    valid_readings = filter_valid_readings(readings, "sensor_id", *extra_keys)
    grouped = valid_readings.groupBy("sensor_id", *extra_keys, "time_id")
    return grouped.agg(F.avg("air_temp").alias("air_temp"))


def average_temperature_by_zone_hour(
    readings: DataFrame, zone_nta_links: DataFrame, period: Period | None = None
) -> DataFrame:
    """Compute hourly ``avg_temp`` and ``readings`` for each zone from its linked neighbourhoods."""
    partial_sums = (
        _filter_valid_temperatures(readings)
        .groupBy("nta_code", "date", "hour")
        .agg(*temperature_partial_aggs())
    )
    joined = filter_by_period(with_reading_hour(partial_sums), period).join(
        zone_nta_links, "nta_code"
    )
    return joined.groupBy(*ZONE_HOUR_KEY).agg(*temperature_rollup_aggs())


def zone_hour_pickups(trips: DataFrame, period: Period | None = None) -> DataFrame:
    """Compute ``pickups`` and ``revenue`` for each zone and hour with at least one pickup."""
    aggs = [F.count("*").alias("pickups"), revenue()]
    return aggregate_trips_by_hour(
        key_by_pickup_zone(trips), ["location_id"], aggs, period
    )


def with_pickup_counts(
    zone_hours: DataFrame, trips: DataFrame, period: Period | None = None
) -> DataFrame:
    """Add the ``pickups`` count to rows keyed by zone and hour, defaulting to 0."""
    counts = zone_hour_pickups(trips, period).drop("revenue")
    return zone_hours.join(counts, list(ZONE_HOUR_KEY), "left").withColumn(
        "pickups", zero_if_null("pickups")
    )


def with_zone_pickups(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Add total ``pickups`` per ``location_id``, with no time filter, defaulting to 0."""
    counts = key_by_pickup_zone(trips).groupBy("location_id").count()
    joined = zones.join(counts, "location_id", "left")
    return joined.select(*zones.columns, zero_if_null("count").alias("pickups"))


def with_nta_reading_counts(ntas: DataFrame, readings: DataFrame) -> DataFrame:
    """Add total ``readings`` per ``nta_code``, with no time filter, defaulting to 0."""
    joined = ntas.join(readings.groupBy("nta_code").count(), "nta_code", "left")
    return joined.select(*ntas.columns, zero_if_null("count").alias("readings"))


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count trips per non-null origin-destination pair, with no time filter."""
    return (
        filter_not_null(trips, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("trips"))
    )
