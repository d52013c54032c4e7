"""Stateless streaming jobs that append new data to the star schema's fact tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.operators.joins import materialize_lookup
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans import grain
from fareweather.plans.star import builders
from fareweather.plans.star.hours import TimeDimension, build_times
from fareweather.plans.star.jobs import TRIP_HOUR_COLUMNS
from fareweather.sources.archive import restore_csv_files
from fareweather.sources.delimited import stream_csv
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import MergeTable
from fareweather.streaming.sinks import BatchLog, StreamJob, resolve_stream_folder


def trips_fact_job(
    landing_dir: str, time_dim: TimeDimension, output_dir: str
) -> StreamJob:
    """Build a job that appends trips from CSV files in ``landing_dir`` to ``<output_dir>/trips``.

    Only trips covered by the static ``time_dim`` are kept. Spark's file sink commits each file
    exactly once.
    """
    spark = time_dim.times.sparkSession
    path = f"{output_dir}/trips"
    trips_df = builders.build_trips(
        stream_csv(spark, landing_dir, schemas.TRIP_FILE), time_dim
    )
    writer = trips_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer, output_dir, lambda: spark.read.schema(schemas.TRIPS).parquet(path)
    )


def stream_fact_trips(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Stream archived trips into the fact table and return it with time keys resolved to hours.

    The archive is restored to ``<output>/arrivals`` once. Later runs with the same ``output``
    resume from the checkpoint and process only newly added files.
    """
    tables = SourceTables(spark, data_dir)
    output_dir = resolve_stream_folder(spark, output)
    landing_dir = f"{output_dir}/arrivals"
    if not HadoopFolder(spark, output_dir).has("arrivals"):
        staging_name = f".arrivals-{uuid4().hex}"
        restore_csv_files(
            tables.trip_lines(), schemas.TRIP_FILE, f"{output_dir}/{staging_name}"
        )
        HadoopFolder(spark, output_dir).rename(staging_name, "arrivals")
    time_dim = TimeDimension.counted(build_times(tables.readings(), period))
    return time_dim.resolve(
        trips_fact_job(landing_dir, time_dim, output_dir).run(), **TRIP_HOUR_COLUMNS
    )


def get_streamed_times_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the time dimension table maintained by ``temperatures_fact_job``."""
    return MergeTable(spark, f"{output_dir}/times", schemas.TIMES, F.col("year"))


def temperatures_fact_job(
    readings_df: DataFrame, links_df: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that appends each reading to ``<output_dir>/temperatures``, once per linked zone.

    New hours are upserted into ``<output_dir>/times`` first to preserve referential integrity.
    """
    spark = readings_df.sparkSession
    times_table = get_streamed_times_table(spark, output_dir)
    temperatures_log = BatchLog(
        spark, f"{output_dir}/temperatures", schemas.TEMPERATURES
    )
    zone_lookup_df = materialize_lookup(links_df)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        times_table.upsert(build_times(batch_df, None), ["time_id"])
        keyed_df = grain.filter_not_null(grain.with_reading_hour(batch_df), "time_id")
        facts_df = keyed_df.join(zone_lookup_df, "nta_code").select(
            *schemas.TEMPERATURES.names
        )
        temperatures_log.append(facts_df, batch_id)

    return StreamJob(
        readings_df.writeStream.foreachBatch(append_batch),
        output_dir,
        temperatures_log.read,
    )


def stream_fact_temperatures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream readings into the temperatures fact table and the time dimension.

    Returns the fact rows with time keys resolved to hours.
    """
    tables = SourceTables(spark, data_dir)
    output_dir = resolve_stream_folder(spark, output)
    job = temperatures_fact_job(
        tables.reading_stream(), builders.build_links_from_sources(tables), output_dir
    )
    facts_df = job.run(every)
    time_dim = TimeDimension.counted(get_streamed_times_table(spark, output_dir).read())
    return time_dim.resolve(facts_df, time_id="hour_start")
