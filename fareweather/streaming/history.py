"""Streaming deduplication and sessionization over the full event history.

This state grows with the data, so it is kept in the output table rather than the executors' state
stores. Each micro-batch reads only the partitions that its event times can affect.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather.functions import clock
from fareweather.functions.stats import HOT_THRESHOLD
from fareweather.operators.columns import explode_range
from fareweather.operators.series import assign_overlap_run_ids
from fareweather.period import midnight_key
from fareweather.plans import grain
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import MergeTable
from fareweather.streaming.sinks import BatchLog, StreamJob, resolve_stream_folder

_HOURS_PER_WEEK = 7 * 24
_READING_COLUMNS = ["sensor_id", "hour_start", "air_temp"]
_EPISODE_SCHEMA = """
    sensor_id string, first_hour timestamp_ntz, last_hour timestamp_ntz,
    readings bigint, peak_temp double
"""


def dedup_job(readings_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends deduplicated readings to ``<output_dir>/readings``.

    Duplicates are dropped no matter how late they arrive.
    """
    valid_df = grain.filter_valid_readings(readings_df, "sensor_id").select(
        "sensor_id",
        grain.hour_start(),
        "air_temp",
        clock.week_of("time_id").alias("week"),
    )
    log = BatchLog(
        readings_df.sparkSession, f"{output_dir}/readings", valid_df.schema, by="week"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = log.read_before(batch_df, batch_id)
        log.append(
            batch_df.distinct().join(existing_df, batch_df.columns, "anti"), batch_id
        )

    writer = valid_df.writeStream.foreachBatch(append_batch)
    return StreamJob(writer, output_dir, lambda: log.read().select(*_READING_COLUMNS))


def stream_reading_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate readings. A corrected temperature for the same hour counts as a new reading."""
    readings_df = SourceTables(spark, data_dir).reading_stream()
    return dedup_job(readings_df, resolve_stream_folder(spark, output)).run(every)


def merge_episodes(episodes_df: DataFrame, max_step: int) -> DataFrame:
    """Merge each sensor's episodes that overlap or are at most ``max_step`` hours apart."""
    intervals_df = episodes_df.withColumns(
        {"first": clock.hour_key("first_hour"), "last": clock.hour_key("last_hour")}
    )
    return (
        assign_overlap_run_ids(
            intervals_df, ["sensor_id"], "first", "last", max_step=max_step
        )
        .groupBy("sensor_id", "run")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum("readings").alias("readings"),
            F.max("peak_temp").alias("peak_temp"),
        )
        .drop("run")
    )


def _find_affected_weeks(
    table: MergeTable, hourly_df: DataFrame, batch_weeks: list[date], max_step: int
) -> set[str]:
    """Return the week partitions containing an episode that would merge with a ``hourly_df`` row.

    ``batch_weeks`` holds the Monday of each week in ``hourly_df`` and is used to prune partitions.
    """
    week_start_keys = [midnight_key(monday) for monday in batch_weeks]

    def may_overlap(part: str, earliest_hour: float | None) -> bool:
        upper_bound = (
            midnight_key(date.fromisoformat(part)) + _HOURS_PER_WEEK + max_step
        )
        lower_bound = -math.inf if earliest_hour is None else earliest_hour - max_step
        return any(
            lower_bound - _HOURS_PER_WEEK < start < upper_bound
            for start in week_start_keys
        )

    candidate_parts = [
        part
        for part, earliest_hour in table.statistics().items()
        if may_overlap(part, earliest_hour)
    ]
    start_key = clock.hour_key("first_hour")
    end_key = clock.hour_key("last_hour")
    padded_hours_df = explode_range(
        table.read(candidate_parts), "time_id", start_key - max_step, end_key + max_step
    )
    batch_keys_df = hourly_df.select("sensor_id", start_key.alias("time_id"))
    return table.parts_of(
        padded_hours_df.join(batch_keys_df, ["sensor_id", "time_id"], "semi")
    )


def heat_episodes_job(
    readings_df: DataFrame,
    output_dir: str,
    hot_threshold: float = HOT_THRESHOLD,
    max_step: int = 2,
) -> StreamJob:
    """Build a job that maintains each sensor's heat episodes in ``<output_dir>/table``.

    Spark's session windows either require a watermark or emit every session in every batch.
    Instead, episodes are partitioned by end week, and a batch rewrites only its own weeks and those
    of the episodes it merges with. Counts are additive, so the table records the last committed
    batch ID and replayed batches are skipped to avoid double counting.
    """
    end_week = clock.week_of(clock.hour_key("last_hour"))
    schema = StructType.fromDDL(_EPISODE_SCHEMA)
    earliest_hour = F.min(clock.hour_key("first_hour"))
    table = MergeTable(
        readings_df.sparkSession, f"{output_dir}/table", schema, end_week, earliest_hour
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        hourly_df = table.receive(
            batch_df.groupBy("sensor_id", "time_id")
            .agg(
                grain.hour_start("first_hour"),
                grain.hour_start("last_hour"),
                F.count("*").alias("readings"),
                F.max("air_temp").alias("peak_temp"),
            )
            .drop("time_id")
        )
        if batch_weeks := [
            monday for (monday,) in hourly_df.select(end_week).distinct().collect()
        ]:
            affected_weeks = {
                *map(str, batch_weeks),
                *_find_affected_weeks(table, hourly_df, batch_weeks, max_step),
            }
            episodes_df = merge_episodes(
                table.read(affected_weeks).unionByName(hourly_df), max_step
            )
            table.replace(affected_weeks, episodes_df, batch_id)

    hot_readings_df = grain.filter_valid_readings(
        readings_df.filter(F.col("air_temp") >= hot_threshold), "sensor_id"
    )
    writer = hot_readings_df.select(
        "sensor_id", "time_id", "air_temp"
    ).writeStream.foreachBatch(merge_batch)
    return StreamJob(writer, output_dir, table.read)


def stream_heat_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each sensor's hot readings, merging episodes that a late reading connects."""
    readings_df = SourceTables(spark, data_dir).reading_stream()
    return heat_episodes_job(readings_df, resolve_stream_folder(spark, output)).run(
        every
    )
