"""Streaming tests covering out-of-order data, multiple micro-batches, crashes and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from fareweather import schemas
from fareweather.catalog import jobs
from fareweather.period import STUDY_MONTH
from fareweather.plans.star.builders import build_times_from_sources
from fareweather.plans.star.jobs import TRIP_HOUR_COLUMNS
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import ManifestLog, read_current
from fareweather.streaming import aggregates, facts, history
from fareweather.streaming.sinks import BatchLog
from tests import rows
from tests.compare import assert_matches_sql, assert_rows
from tests.faults import stopping
from tests.rows import export, july, make_nta, make_reading, trip, zone

# Each stream's last write in a micro-batch. A crash just after it makes Spark replay the batch.
LAST_WRITES = {
    "stream_hourly_zone_demand": (ManifestLog, "commit"),
    "stream_demand_weather_join": (ManifestLog, "commit"),
    "stream_sliding_temperature": (ManifestLog, "commit"),
    "stream_sensor_status": (ManifestLog, "commit"),
    "stream_delivery_monitor": (ManifestLog, "commit"),
    "stream_heat_sessions": (ManifestLog, "commit"),
    "stream_reading_dedup": (BatchLog, "append"),
    "stream_fact_temperatures": (BatchLog, "append"),
}


@pytest.mark.parametrize("name", LAST_WRITES)
def test_out_of_order_stream_with_replay_matches_batch_result(
    spark, awkward_dir, tmp_path, name
):
    lookups = {
        table: rows.read_rows(awkward_dir, table)
        for table in ("taxi_zones", "nta_files")
    }
    data_dir = rows.write_tables(tmp_path / "tables", **lookups)
    output = str(tmp_path / "out")

    def ingest_batch(batch_index):
        for table in ("taxi_trips", "sensor_readings"):
            source_rows = rows.read_rows(awkward_dir, table)
            random.Random(5).shuffle(source_rows)
            rows.append_parquet_file(data_dir, table, source_rows[batch_index::3])
        return jobs()[name](spark, data_dir, output=output)

    ingest_batch(0)
    with stopping(*LAST_WRITES[name], afterwards=True):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            ingest_batch(1)
    assert_matches_sql(ingest_batch(2), awkward_dir, name)
    if name == "stream_fact_temperatures":
        times_df = facts.get_streamed_times_table(spark, output).read()
        assert_matches_sql(times_df, awkward_dir, "distinct_hours")


def test_trip_files_are_loaded_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    time_dim = build_times_from_sources(SourceTables(spark, awkward_dir), STUDY_MONTH)
    lines = rows.read_rows(awkward_dir, "trip_file_lines")

    def run_stream():
        return facts.trips_fact_job(
            str(landing_dir), time_dim, str(tmp_path / "out")
        ).run()

    assert run_stream().schema == schemas.TRIPS
    for name in ("b.csv", "a.csv"):
        text = "\n".join(row["line"] for row in lines if row["file_name"] == name)
        (landing_dir / name).write_text(text)
        run_stream()
    assert_matches_sql(
        time_dim.resolve(run_stream(), **TRIP_HOUR_COLUMNS),
        awkward_dir,
        "stream_fact_trips",
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    data_dir = rows.write_tables(tmp_path, taxi_trips=[trip()])
    output = str(tmp_path / "out")
    aggregates.stream_hourly_zone_demand(spark, data_dir, output)
    os.utime(rows.append_parquet_file(data_dir, "taxi_trips", [trip()]), (1, 1))
    demand_df = aggregates.stream_hourly_zone_demand(spark, data_dir, output)
    assert_rows(demand_df, [(1, july(), 2, 2, 20.0)])


def test_running_stream_ingests_new_files(spark, tmp_path):
    data_dir = rows.write_tables(tmp_path, sensor_readings=[make_reading()])
    job = history.dedup_job(
        SourceTables(spark, data_dir).reading_stream(), str(tmp_path / "out")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        duplicate = make_reading(date="07/01/2018")
        corrected = make_reading(air_temp=71.0)
        rows.append_parquet_file(data_dir, "sensor_readings", [duplicate, corrected])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("S1", july(), 70.0), ("S1", july(), 71.0)])


def test_late_reading_merges_sessions_ending_in_different_weeks(spark, tmp_path):
    initial_readings = [
        make_reading(july(hour), 90.0) for hour in (-200, 20, 22, 26, 29)
    ]
    data_dir = rows.write_tables(tmp_path, sensor_readings=initial_readings)
    output = str(tmp_path / "out")
    assert history.stream_heat_sessions(spark, data_dir, output).count() == 4

    rows.append_parquet_file(
        data_dir,
        "sensor_readings",
        [make_reading(july(24), 99.0), make_reading(july(28), 84.9)],
    )
    assert_rows(
        history.stream_heat_sessions(spark, data_dir, output).drop("sensor_id"),
        [
            (july(-200), july(-200), 1, 90.0),
            (july(20), july(26), 4, 99.0),
            (july(29), july(29), 1, 90.0),
        ],
    )


def test_late_reading_rewrites_only_affected_weekly_partitions(spark, tmp_path):
    weekly_readings = [make_reading(july(100 + 168 * week), 90.0) for week in range(5)]
    long_session = [make_reading(july(hour), 90.0, "S2") for hour in range(102, 500, 2)]
    data_dir = rows.write_tables(
        tmp_path, sensor_readings=weekly_readings + long_session
    )
    output = f"{tmp_path}/out"
    initial_files = set(
        history.stream_heat_sessions(spark, data_dir, output).inputFiles()
    )
    rows.append_parquet_file(
        data_dir, "sensor_readings", [make_reading(july(100), 95.0, "S2")]
    )
    updated_df = history.stream_heat_sessions(spark, data_dir, output)
    assert (
        len(initial_files) == 5
        and len(initial_files & set(updated_df.inputFiles())) == 3
    )
    assert_rows(
        updated_df.filter("sensor_id = 'S2'"), [("S2", july(100), july(498), 200, 95.0)]
    )


def test_small_status_batch_writes_only_updated_sensors(spark, tmp_path):
    readings = [make_reading(sensor=f"S{i}") for i in range(50)]
    data_dir = rows.write_tables(tmp_path, sensor_readings=readings)
    output = f"{tmp_path}/out"
    initial_files = set(
        aggregates.stream_sensor_status(spark, data_dir, output).inputFiles()
    )
    rows.append_parquet_file(data_dir, "sensor_readings", [make_reading(july(1))])
    updated_df = aggregates.stream_sensor_status(spark, data_dir, output)
    assert updated_df.count() == 50 and initial_files < set(updated_df.inputFiles())
    assert (
        spark.read.parquet(*set(updated_df.inputFiles()) - initial_files).count() == 1
    )


def test_archived_trip_stream_resumes_without_duplicates(spark, awkward_dir, tmp_path):
    facts.stream_fact_trips(spark, awkward_dir, output=str(tmp_path))
    rerun_df = facts.stream_fact_trips(spark, awkward_dir, output=str(tmp_path))
    assert_matches_sql(rerun_df, awkward_dir, "stream_fact_trips")


def test_demand_weather_join_handles_late_data_on_either_side(spark, tmp_path):
    data_dir = rows.write_tables(
        tmp_path,
        taxi_zones=[zone(1, "Oak")],
        nta_files=[export(make_nta("N1", "Oak"))],
        taxi_trips=[trip(july(0)), trip("7/1/2041 0:00")],
        sensor_readings=[make_reading(july(1), 70.0)],
    )
    output = str(tmp_path / "out")
    assert aggregates.stream_demand_weather_join(spark, data_dir, output).isEmpty()

    rows.append_parquet_file(data_dir, "taxi_trips", [trip(july(0)), trip(july(1))])
    rows.append_parquet_file(
        data_dir,
        "sensor_readings",
        [make_reading(july(0), 60.0), make_reading(july(1), 80.0)],
    )
    aggregates.stream_demand_weather_join(spark, data_dir, output)
    stored_df = read_current(spark, f"{output}/table")
    assert_rows(stored_df, [(1, july(0), 2, 1, 60.0), (1, july(1), 1, 2, 75.0)])
