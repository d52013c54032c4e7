"""The time dimension and hour key lookups for fact tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions import clock
from fareweather.operators.joins import broadcast_if_small
from fareweather.period import Period, midnight_key
from fareweather.plans import grain
from fareweather.sources.scratch import materialize_with_metrics

# Upper bound on lookup row size in this module: a key, an hour and at most 13 characters.
_ROW_BYTES = 48


def build_times(readings: DataFrame, period: Period | None) -> DataFrame:
    """Build the time dimension: one row per hour with a reading, limited to ``period`` if given.

    Hours are derived from the data, not generated, so the row count reveals a citywide outage.
    """
    hours = grain.aggregate_readings_by_hour(
        readings, [], [F.count("*").alias("readings")], period
    )
    return hours.withColumns(clock.calendar_parts("time_id")).select(
        *schemas.TIMES.names
    )


@dataclass(frozen=True)
class TimeDimension:
    """A time dimension with a guaranteed maximum row count, such as the hours in its period.

    Keys are looked up without parsing fact timestamps. An hour has at most eight valid string
    formats, so the small dimension is expanded to all of them and joined on the string, which is
    much cheaper than parsing every row.
    """

    times: DataFrame
    at_most: int

    @classmethod
    def counted(cls, times: DataFrame) -> TimeDimension:
        """Materialize and count a dimension whose size is not bounded by a period."""
        materialized, metrics = materialize_with_metrics(times, hours=F.count("*"))
        return cls(materialized, metrics["hours"])

    def key_trips(
        self, trips: DataFrame, time_col: str, how: str = "inner"
    ) -> DataFrame:
        """Look up the hour key for string column ``time_col`` and add it as ``<time_col>_id``."""
        lookup = self._spelt(clock.hour_prefix_variants("time_id")).toDF(
            "_spelling", f"{time_col}_id"
        )
        join_condition = clock.extract_hour_prefix(time_col) == F.col("_spelling")
        return trips.join(lookup, join_condition, how).drop("_spelling")

    def key_readings(self, readings: DataFrame) -> DataFrame:
        """Add ``time_id`` by joining on the ``date`` string and ``hour``; drop unmatched rows."""
        lookup = self._spelt(clock.day_format_variants("time_id"), "hour").toDF(
            "date", "time_id", "hour"
        )
        return readings.join(lookup, ["date", "hour"])

    def key_trips_year_blind(self, staged: DataFrame, month: date) -> DataFrame:
        """Add pickup and drop-off hour keys using the pickup month and their own day and hour."""
        with_pickup_key = self._key_in_any_year(
            staged, "pu_date_id", month, "pu_day", "pu_hour"
        )
        return self._key_in_any_year(
            with_pickup_key, "do_date_id", month, "do_day", "do_hour"
        )

    def key_readings_year_blind(self, staged: DataFrame, month: date) -> DataFrame:
        """Add ``time_id`` to staged readings by month, day and hour, ignoring the year."""
        return self._key_in_any_year(staged, "time_id", month, "day", "hour")

    def resolve(self, fact: DataFrame, **names: str) -> DataFrame:
        """Add the start timestamp of each hour key; ``names`` maps key column to output column."""
        day = F.make_date("year", "month", "day").cast("timestamp_ntz")
        hour_starts = self._small(
            self.times.select("time_id", day + F.make_dt_interval(hours="hour"))
        )
        for key_col, output_col in names.items():
            fact = fact.join(hour_starts.toDF(key_col, output_col), key_col).select(
                *fact.columns, output_col
            )
        return fact

    def _key_in_any_year(
        self, df: DataFrame, key_col: str, month: date, day_col: str, hour_col: str
    ) -> DataFrame:
        hour_key = (
            midnight_key(month)
            + (F.col(day_col) - 1) * 24
            + F.col(hour_col).cast("long")
        )
        is_valid = (F.col("month") == month.month) & F.col(hour_col).between(0, 23)
        lookup = self._small(self.times.select(F.col("time_id").alias(key_col)))
        return df.join(lookup, F.when(is_valid, hour_key) == F.col(key_col))

    def _spelt(self, variants: list[Column], *extra_cols: str) -> DataFrame:
        variant = F.explode(F.array_distinct(F.array(*variants)))
        return self._small(
            self.times.select(variant, "time_id", *extra_cols), len(variants)
        )

    def _small(self, lookup: DataFrame, rows_per_hour: int = 1) -> DataFrame:
        return broadcast_if_small(lookup, self.at_most * rows_per_hour * _ROW_BYTES)
