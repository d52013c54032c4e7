"""Resumable multi-month backfill of the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fareweather.functions import clock
from fareweather.functions.values import zero_if_null
from fareweather.operators.columns import union_all
from fareweather.period import Period
from fareweather.plans import grain
from fareweather.plans.star import builders
from fareweather.plans.star.hours import TimeDimension, build_times
from fareweather.plans.star.staging import RawInputs
from fareweather.plans.star.store import PARTITION_COLUMN, SCHEMAS, StarStore
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.parquet import read_partitioned, write_partitioned
from fareweather.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    new_scratch_path,
)
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import ManifestLog

_MONTH_COLUMN = "month_start"
_OBSERVED_HOURS = "observed_hours"
# The hour key column that determines each row's month partition.
_TIME_KEY_BY_TABLE = {
    "times": "time_id",
    "trips": "pu_date_id",
    "temperatures": "time_id",
}


@dataclass(frozen=True)
class MonthlyStar:
    """A star schema with month-partitioned time and fact tables and a log of completed months."""

    spark: SparkSession
    path: str

    def finished_months(self) -> list[date]:
        completed = self._progress.current().folders
        return sorted(
            date.fromisoformat(name) for name in completed if name != "locations"
        )

    def backfill(
        self, inputs: RawInputs, months: Period | None = None, *, redo: bool = False
    ) -> list[date]:
        """Write missing or stale months, or all months with ``redo``, and return those written.

        Only months with readings are written. Trips are partitioned by pickup month but may end in
        an observed hour of any month. A completed month therefore becomes stale when the observed
        hours change in that month or in any of its trips' dropoff months.

        Source timestamps are strings, so scans cannot prune by month. Each input is therefore
        keyed once into a scratch table, from which the months are written one at a time.
        """
        time_dim = TimeDimension.counted(build_times(inputs.readings, None))
        hours_by_month = time_dim.times.groupBy(
            clock.month_of("time_id").cast("string")
        )
        current_checksums = dict(
            hours_by_month.agg(F.bit_xor(F.xxhash64("time_id"))).collect()
        )
        stored_checksums = (
            {} if redo else self._progress.current().notes.get(_OBSERVED_HOURS, {})
        )

        def needs_backfill(month: date) -> bool:
            previous = stored_checksums.get(str(month))
            return not previous or any(
                current_checksums.get(name) != checksum
                for name, checksum in previous.items()
            )

        candidate_months = grain.filter_by_period(time_dim.times, months).select(
            clock.month_of("time_id")
        )
        pending = sorted(
            month
            for (month,) in candidate_months.distinct().collect()
            if needs_backfill(month)
        )
        locations = self._locations(inputs)
        for name in _TIME_KEY_BY_TABLE:
            HadoopFolder(self.spark, f"{self.path}/{name}").create()
        if not pending:
            return pending

        keyed_trips = time_dim.key_trips(
            time_dim.key_trips(inputs.trips, "pu_date"), "do_date", "left"
        )
        dropoff_key = F.coalesce(
            "do_date_id", clock.hour_key(clock.parse_minute("do_date"))
        )
        trips = keyed_trips.select(
            *SCHEMAS["trips"].names, clock.month_of(dropoff_key).alias("ends_in")
        )
        trips, metrics = materialize_with_metrics(
            _cluster_by_month("trips", trips, pending),
            spans=F.collect_set(F.struct(_MONTH_COLUMN, "ends_in")),
        )
        temperatures = builders.build_temperatures(inputs.readings, time_dim, locations)
        tables = {
            "times": _cluster_by_month("times", time_dim.times, pending),
            "trips": grain.filter_not_null(trips, "do_date_id").drop("ends_in"),
            "temperatures": materialize(
                _cluster_by_month("temperatures", temperatures, pending)
            ),
        }
        for month in pending:
            self._record(str(month), None)
            for name, table in tables.items():
                self._write_month(name, table, month)
            dependency_months = {
                month,
                *(end for start, end in metrics["spans"] if start == month and end),
            }
            checksums = {
                name: current_checksums.get(name)
                for name in map(str, dependency_months)
            }
            self._record(str(month), f"{_MONTH_COLUMN}={month}", checksums)
        release(trips, tables["temperatures"], time_dim.times)
        return pending

    def read(self, name: str) -> DataFrame:
        """Read the completed months of ``times``, ``trips`` or ``temperatures``.

        The result includes the ``month_start`` partition column.
        """
        schema = StructType([*SCHEMAS[name], StructField(_MONTH_COLUMN, DateType())])
        df = read_partitioned(self.spark, f"{self.path}/{name}", schema)
        return df.filter(F.col(_MONTH_COLUMN).isin(self.finished_months()))

    def summary(self) -> DataFrame:
        """Report each completed month's hour and fact row counts, and whether it has every hour."""
        count_cols = {
            "times": "hours",
            "trips": "trip_rows",
            "temperatures": "temperature_rows",
        }
        expected_hours = (F.dayofmonth(F.last_day(_MONTH_COLUMN)) * 24).cast("long")
        return (
            union_all(
                self.read(name)
                .groupBy(_MONTH_COLUMN)
                .agg(F.count("*").alias(count_col))
                for name, count_col in count_cols.items()
            )
            .groupBy(_MONTH_COLUMN)
            .agg(
                *(
                    zero_if_null(F.sum(count_col)).alias(count_col)
                    for count_col in count_cols.values()
                )
            )
            .select(
                _MONTH_COLUMN,
                "hours",
                expected_hours.alias("expected_hours"),
                (F.col("hours") == expected_hours).alias("complete"),
                "trip_rows",
                "temperature_rows",
            )
        )

    @property
    def _progress(self) -> ManifestLog:
        return ManifestLog(self.spark, f"{self.path}/progress")

    def _record(self, name: str, folder: str | None, hours: dict | None = None) -> None:
        """Mark a manifest entry as complete, or as incomplete if ``folder`` is None.

        ``hours`` holds per-month checksums of the observed hours that the entry depends on.
        """
        manifest = self._progress.current()
        completed = {
            entry: path
            for entry, path in (manifest.folders | {name: folder}).items()
            if path
        }
        if completed != manifest.folders:
            checksums = manifest.notes.get(_OBSERVED_HOURS, {}) | {name: hours}
            self._progress.commit(manifest, completed, **{_OBSERVED_HOURS: checksums})

    def _locations(self, inputs: RawInputs) -> DataFrame:
        store = StarStore(self.spark, self.path)
        if "locations" not in self._progress.current().folders:
            store.write(
                "locations", builders.build_locations(inputs.zones, inputs.ntas)
            )
            self._record("locations", "locations")
        return store.read("locations")

    def _write_month(self, name: str, table: DataFrame, month: date) -> None:
        month_df = table.filter(F.col(_MONTH_COLUMN) == month)
        path = f"{self.path}/{name}/{_MONTH_COLUMN}={month}"
        write_partitioned(
            month_df.drop(_MONTH_COLUMN), path, [], cluster_by=[PARTITION_COLUMN[name]]
        )


def _cluster_by_month(name: str, table: DataFrame, months: list[date]) -> DataFrame:
    """Filter to ``months`` and sort by month within partitions to enable data skipping."""
    df = table.withColumn(_MONTH_COLUMN, clock.month_of(_TIME_KEY_BY_TABLE[name]))
    return df.filter(F.col(_MONTH_COLUMN).isin(months)).sortWithinPartitions(
        _MONTH_COLUMN
    )


def star_backfill_months(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill the star schema for every month with readings, and summarise each stored month."""
    star = MonthlyStar(spark, output or new_scratch_path(spark, "star"))
    star.backfill(RawInputs.from_tables(SourceTables(spark, data_dir)), period)
    return star.summary()
