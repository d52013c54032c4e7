"""Build the star schema's two dimension tables and two fact tables from the four inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from fareweather import schemas
from fareweather.functions.names import NTA_DELIMITER, ZONE_DELIMITER
from fareweather.operators.joins import materialize_lookup
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star import staging
from fareweather.plans.star.hours import TimeDimension, build_times
from fareweather.sources.tables import SourceTables


class StarSchema(NamedTuple):
    """The dimension and fact tables. The fact tables join on zone and hour key."""

    times: DataFrame
    locations: DataFrame
    trips: DataFrame
    temperatures: DataFrame


@dataclass(frozen=True)
class StarConfig:
    """Options that control which rows the star schema contains.

    ``year_blind`` matches facts to hours by month, day and hour only, and takes a drop-off's month
    from its pickup. This includes rows from other years and maps a drop-off just after month end
    to the first day of the pickup month, so use it only to reproduce tables keyed that way.

    ``distinct_links`` deduplicates zone-neighbourhood links, so a reading appears once per zone
    even if several of the zone's names match.
    """

    period: Period = STUDY_MONTH
    year_blind: bool = False
    distinct_links: bool = False

    def __post_init__(self) -> None:
        if self.year_blind and not self.period.within_one_month:
            raise ValueError(
                "year-blind matching needs a period within one calendar month"
            )

    @property
    def blind_month(self) -> date | None:
        """The first day of the target month for year-blind matching, or None if disabled."""
        return self.period.start.replace(day=1) if self.year_blind else None


def build_locations(
    zones: DataFrame,
    ntas: DataFrame,
    also_on: Sequence[str] = (),
    zone_delimiter: str = ZONE_DELIMITER,
    nta_delimiter: str = NTA_DELIMITER,
) -> DataFrame:
    """Build the location dimension: one row per exact match of zone and neighbourhood names.

    Rows are not deduplicated. Pass ``also_on=["boro_name"]`` to match within boroughs only.
    """
    join_keys = ["nta_name", *also_on]
    zone_names = staging.stage_zones(zones, zone_delimiter)
    nta_codes = staging.stage_ntas(ntas, nta_delimiter).select(*join_keys, "nta_code")
    return zone_names.join(nta_codes, join_keys).select(*schemas.LOCATIONS.names)


def get_zone_nta_links(locations: DataFrame) -> DataFrame:
    """Return distinct zone-neighbourhood pairs. Join aggregates to these to avoid duplicates."""
    return (
        grain.filter_not_null(locations, "nta_code")
        .select("location_id", "nta_code")
        .distinct()
    )


def build_trips(
    trips: DataFrame, time_dim: TimeDimension, blind_month: date | None = None
) -> DataFrame:
    """Build the trips fact with hour keys in place of times. Both hours must be in ``time_dim``."""
    if blind_month:
        keyed = time_dim.key_trips_year_blind(staging.stage_trips(trips), blind_month)
    else:
        keyed = time_dim.key_trips(time_dim.key_trips(trips, "pu_date"), "do_date")
    return keyed.select(*schemas.TRIPS.names)


def build_temperatures(
    readings: DataFrame,
    time_dim: TimeDimension,
    locations: DataFrame,
    blind_month: date | None = None,
) -> DataFrame:
    """Build the temperatures fact: one row per reading in ``time_dim`` and matching location."""
    if blind_month:
        keyed = time_dim.key_readings_year_blind(
            staging.stage_readings(readings), blind_month
        )
    else:
        keyed = time_dim.key_readings(readings)
    zone_lookup = materialize_lookup(locations.select("nta_code", "location_id"))
    return keyed.join(zone_lookup, "nta_code").select(*schemas.TEMPERATURES.names)


def build_star(
    inputs: staging.RawInputs,
    config: StarConfig = StarConfig(),
    keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table,
) -> StarSchema:
    """Build all four tables of the star schema.

    ``keep`` is called with each name and table, dimensions first, and returns the DataFrame to use
    downstream. Jobs pass a callback that writes the table, so facts are keyed against stored rows.
    """
    times = keep("times", build_times(inputs.readings, config.period))
    locations = keep("locations", build_locations(inputs.zones, inputs.ntas))
    time_dim = TimeDimension(times, config.period.hours)
    bridge = get_zone_nta_links(locations) if config.distinct_links else locations
    trips = build_trips(inputs.trips, time_dim, config.blind_month)
    temperatures = build_temperatures(
        inputs.readings, time_dim, bridge, config.blind_month
    )
    return StarSchema(
        times, locations, keep("trips", trips), keep("temperatures", temperatures)
    )


def build_star_from_sources(tables: SourceTables, period: Period) -> StarSchema:
    """Build the star schema for a period from the source tables."""
    return build_star(staging.RawInputs.from_tables(tables), StarConfig(period))


def build_times_from_sources(tables: SourceTables, period: Period) -> TimeDimension:
    """Build the time dimension for a period from the source tables."""
    return TimeDimension(build_times(tables.readings(), period), period.hours)


def build_locations_from_sources(tables: SourceTables) -> DataFrame:
    """Build the location dimension from the source tables."""
    return build_locations(
        tables.zones(), staging.parse_nta_rows(tables.nta_documents())
    )


def build_links_from_sources(tables: SourceTables) -> DataFrame:
    """Build the distinct zone-neighbourhood links from the source tables."""
    return get_zone_nta_links(build_locations_from_sources(tables))


def build_trips_from_sources(tables: SourceTables, period: Period) -> DataFrame:
    """Build the trips fact for a period from the source tables."""
    return build_trips(tables.trips(), build_times_from_sources(tables, period))
