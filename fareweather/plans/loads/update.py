"""Load the star schema incrementally by month, without rereading earlier deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather import schemas
from fareweather.functions import clock
from fareweather.functions.values import all_of, finite_or_null
from fareweather.period import Period
from fareweather.plans.star import builders
from fareweather.plans.star.hours import TimeDimension, build_times
from fareweather.plans.star.staging import RawInputs
from fareweather.plans.star.store import SCHEMAS
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.literal import empty_table, table_from_rows
from fareweather.sources.parquet import write_partitioned
from fareweather.sources.scratch import new_scratch_path
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import ManifestLog

_TRIP_TIME_COLUMNS = ("pu_date", "do_date")
_REPORT_SCHEMA = """
    run_month date, hours bigint, trip_rows bigint, waiting_trips bigint, rejected_trips bigint,
    temperature_rows bigint, released_trips bigint, revenue double
"""


class IncrementalStar:
    """An incrementally loaded star schema that matches a full rebuild after every run.

    A trip stays pending until readings arrive for both its pickup and drop-off hours. Each run
    writes new folders and commits all tables atomically, so an interrupted run changes nothing.
    The location dimension is fixed by the first run, since stored temperatures depend on it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = ManifestLog(spark, f"{path}/runs")

    def exists(self) -> bool:
        """Return whether any run has been committed."""
        return self._versions.current().number > 0

    def update(self, month: date, inputs: RawInputs) -> None:
        """Load one month's deliveries, skipping the month if it is already loaded."""
        base = self._versions.current()
        if f"trips/{month}" in base.folders:
            return
        run_folder = self._versions.new_folder()
        path = self._versions.path(run_folder)
        existing = self.read()

        def write_dimension(name: str, dimension: DataFrame) -> DataFrame:
            dimension.write.parquet(f"{path}/{name}")
            return self._spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}")

        times = write_dimension(
            "times", existing.times.union(build_times(inputs.readings, None)).distinct()
        )
        time_dim = TimeDimension(times, times.count())
        new_locations = builders.build_locations(inputs.zones, inputs.ntas)
        locations = write_dimension(
            "locations", existing.locations if base.number else new_locations
        )
        metrics = self._write_trips(
            inputs.trips, time_dim, f"{path}/trips"
        ) | write_partitioned(
            builders.build_temperatures(inputs.readings, time_dim, locations),
            f"{path}/temperatures",
            [],
            cluster_by=["location_id"],
            measures={"temperatures": F.count("*")},
        )
        folders = {
            "times": f"{run_folder}/times",
            "locations": f"{run_folder}/locations",
            "waiting": f"{run_folder}/trips/verdict=waiting",
            f"trips/{month}": f"{run_folder}/trips/verdict=kept",
            f"rejected/{month}": f"{run_folder}/trips/verdict=rejected",
            f"temperatures/{month}": f"{run_folder}/temperatures",
        }
        for folder in folders.values():
            HadoopFolder(self._spark, self._versions.path(folder)).create()
        runs = [
            *base.notes.get("runs", []),
            {"month": str(month), "hours": time_dim.at_most, **metrics},
        ]
        self._versions.commit(base, base.folders | folders, runs=runs)

    def read(self) -> builders.StarSchema:
        """Read the four star schema tables."""
        return builders.StarSchema(
            *(self._read(name, schema) for name, schema in SCHEMAS.items())
        )

    def waiting(self) -> DataFrame:
        """Return the raw trips whose pickup or drop-off hour has no reading yet."""
        return self._read("waiting", schemas.TRIP_FILE)

    def rejected(self) -> DataFrame:
        """Return the raw trips with a missing or invalid timestamp."""
        return self._read("rejected", schemas.TRIP_FILE)

    def history(self) -> DataFrame:
        """Return the table totals after each run, and the number of pending trips it loaded."""
        runs = self._versions.current().notes.get("runs", [])
        rows = []
        for run_number, run in enumerate(runs, 1):
            kept, rejected, temperatures, revenues = (
                [
                    metrics[name]
                    for metrics in runs[:run_number]
                    if metrics[name] is not None
                ]
                for name in ("kept", "rejected", "temperatures", "revenue")
            )
            totals = (
                run["hours"],
                sum(kept),
                run["waiting"],
                sum(rejected),
                sum(temperatures),
            )
            total_revenue = sum(revenues) if revenues else None
            rows.append(
                (
                    date.fromisoformat(run["month"]),
                    *totals,
                    run["released"],
                    total_revenue,
                )
            )
        return table_from_rows(self._spark, rows, _REPORT_SCHEMA)

    def _write_trips(
        self, incoming: DataFrame, time_dim: TimeDimension, path: str
    ) -> dict[str, object]:
        """Write new and pending trips partitioned by ``verdict`` in one pass; return metrics."""
        new_trips = incoming.select(
            *schemas.TRIP_FILE.names, F.lit(False).alias("waited")
        )
        trips = new_trips.unionByName(self.waiting().withColumn("waited", F.lit(True)))
        for time_col in _TRIP_TIME_COLUMNS:
            trips = time_dim.key_trips(trips, time_col, "left")
        has_time_keys = all_of(
            F.isnotnull(f"{time_col}_id") for time_col in _TRIP_TIME_COLUMNS
        )
        has_valid_times = all_of(
            clock.parse_minute(time_col).isNotNull() for time_col in _TRIP_TIME_COLUMNS
        )
        verdict = (
            F.when(has_time_keys, "kept")
            .when(has_valid_times, "waiting")
            .otherwise("rejected")
        )
        # Columns outside the fact table's schema are stored only for pending and rejected trips.
        extra_cols = [
            name for name in schemas.TRIP_FILE.names if name not in schemas.TRIPS.names
        ]
        nulled_cols = {name: F.when(~has_time_keys, F.col(name)) for name in extra_cols}
        counts = {
            status: F.count_if(F.col("verdict") == status)
            for status in ("waiting", "rejected")
        }
        return write_partitioned(
            trips.withColumn("verdict", verdict).withColumns(nulled_cols),
            path,
            ["verdict"],
            cluster_by=["pu_location_id"],
            measures={
                **counts,
                "kept": F.count_if(has_time_keys),
                "released": F.count_if(has_time_keys & F.col("waited")),
                "revenue": F.sum(F.when(has_time_keys, finite_or_null("total_amount"))),
            },
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        folders = self._versions.current().folders.items()
        paths = [
            self._versions.path(folder)
            for name, folder in folders
            if name.split("/")[0] == table
        ]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)


def star_monthly_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each month into the star schema in order, and return the totals after each run."""
    inputs = RawInputs.from_tables(SourceTables(spark, data_dir))
    star = IncrementalStar(spark, output or new_scratch_path(spark, "star"))
    months = inputs.trips.select(clock.first_of_month("file_month"))
    months = months.union(inputs.readings.select(clock.first_of_month("delivered_at")))
    for (month,) in sorted(months.distinct().collect()):
        trips = _filter_by_arrival_month(inputs.trips, "file_month", month)
        readings = _filter_by_arrival_month(inputs.readings, "delivered_at", month)
        star.update(month, inputs._replace(trips=trips, readings=readings))
    return star.history()


def _filter_by_arrival_month(df: DataFrame, arrival_col: str, month: date) -> DataFrame:
    period = Period.month(month.year, month.month)
    return df.filter(
        (F.col(arrival_col) >= period.start) & (F.col(arrival_col) < period.end)
    )
