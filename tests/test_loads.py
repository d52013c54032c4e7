"""Tests for load idempotency, out-of-order batches and recovery from partial failures."""

import random
from datetime import date

import pytest

from fareweather import Period, schemas
from fareweather.operators.checks import QualityError
from fareweather.plans.loads import (
    backfill,
    monthly,
    publish,
    quarantine,
    refresh,
    update,
    upsert,
)
from fareweather.plans.star import store
from fareweather.plans.star.builders import StarConfig
from fareweather.plans.star.staging import InputFiles, RawInputs
from fareweather.plans.star.store import StarStore
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import ManifestLog
from tests import rows
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    collect_sorted_rows,
    create_df,
)
from tests.faults import Stopped, stopping
from tests.rows import AUGUST, JULY, JUNE, NAN, july, make_nta, make_reading, trip, zone

ONE_DAY_CONFIG = StarConfig(Period(JULY, date(2018, 7, 2)))


def _write_input_files(input_dir, hours=24, trips=2):
    readings = [
        make_reading(july(hour), NAN if hour == 5 else 70.0) for hour in range(hours)
    ]
    trip_rows = [trip()] * trips + [trip(origin=None)]
    return InputFiles.under(
        rows.write_files(
            input_dir, trip_rows, readings, [zone(1, "Oak")], [make_nta("N1", "Oak")]
        )
    )


def test_publish_replaces_release_only_after_checks_and_writes_succeed(spark, tmp_path):
    root = str(tmp_path / "star")

    def count_published_rows():
        return [table.count() for table in publish.read_published(spark, root)]

    assert not publish.has_release(spark, root)
    assert_rows(
        publish.publish_star(
            spark, _write_input_files(tmp_path / "a"), root, ONE_DAY_CONFIG
        ),
        [
            ("times", 24, 0, 24, True),
            ("locations", 1, 0, 1, True),
            ("trips", 3, 1, 2, True),
            ("temperatures", 24, 1, 23, True),
        ],
    )
    assert count_published_rows() == [24, 1, 2, 23]
    quarantine_files = set(tmp_path.glob("star/quarantine/*/*"))

    with pytest.raises(QualityError, match="row_count of times is 23"):
        publish.publish_star(
            spark,
            _write_input_files(tmp_path / "b", 23, 7),
            root,
            ONE_DAY_CONFIG,
            enforce=True,
        )
    assert set(tmp_path.glob("star/quarantine/*/*")) == quarantine_files
    larger_inputs = _write_input_files(tmp_path / "c", trips=5)
    with stopping(publish, "write_table", at_call=4), pytest.raises(Stopped):
        publish.publish_star(spark, larger_inputs, root, ONE_DAY_CONFIG)
    assert count_published_rows() == [24, 1, 2, 23]

    publish.publish_star(spark, larger_inputs, root, ONE_DAY_CONFIG)
    assert count_published_rows() == [24, 1, 5, 23]
    assert spark.read.parquet(f"{root}/quarantine/trips").count() == 1


def test_backfill_skips_completed_months_and_retries_failed_month(
    spark, awkward_dir, tmp_path
):
    inputs = RawInputs.from_tables(SourceTables(spark, awkward_dir))
    star = backfill.MonthlyStar(spark, str(tmp_path))
    with stopping(backfill, "write_partitioned", at_call=6), pytest.raises(Stopped):
        star.backfill(inputs, Period.parse("2018-06:2018-08"))
    assert (tmp_path / "trips/month_start=2018-07-01").is_dir()
    assert_rows(star.summary().select("month_start"), [(JUNE,)])

    def list_committed_files():
        return {
            *tmp_path.glob("*/month_start=2018-06-01/*"),
            *tmp_path.glob("locations/*/*"),
        }

    files_before = list_committed_files()
    written_months = star.backfill(inputs)
    assert JULY in written_months and JUNE not in written_months
    assert list_committed_files() == files_before
    assert star.backfill(inputs) == []
    assert_matches_sql(star.summary(), awkward_dir, "star_backfill_months")


def _make_month_boundary_inputs(spark, input_dir, readings, trips):
    delivery_dir = rows.write_files(
        input_dir, trips, readings, [zone(1, "Oak")], [make_nta("N1", "Oak")]
    )
    return RawInputs.from_files(spark, InputFiles.under(delivery_dir))


def test_backfill_reprocesses_months_with_dropoffs_in_new_hours(spark, tmp_path):
    trips = [trip(july(743.9), july(744.1))]
    readings = [make_reading(july(-99)), make_reading(july(743))]
    star = backfill.MonthlyStar(spark, str(tmp_path / "star"))
    star.backfill(_make_month_boundary_inputs(spark, tmp_path / "a", readings, trips))
    updated_inputs = _make_month_boundary_inputs(
        spark, tmp_path / "b", [*readings, make_reading(july(744))], trips
    )
    assert star.backfill(updated_inputs) == [JULY, AUGUST]
    summary_df = star.summary().select("month_start", "trip_rows")
    assert_rows(summary_df, [(JUNE, 0), (JULY, 1), (AUGUST, 0)])


def test_trip_with_late_arriving_hour_loads_once_despite_failure_and_retries(
    spark, tmp_path
):
    trips = [
        trip(july(743.1), july(743.2)),
        trip(july(743.9), july(744.1)),
        trip("no clock"),
    ]
    star = update.IncrementalStar(spark, str(tmp_path / "star"))
    star.update(
        JULY,
        _make_month_boundary_inputs(
            spark, tmp_path / "a", [make_reading(july(743))], trips
        ),
    )
    august_inputs = _make_month_boundary_inputs(
        spark, tmp_path / "b", [make_reading(july(744))], []
    )
    with stopping(ManifestLog, "commit"), pytest.raises(Stopped):
        star.update(AUGUST, august_inputs)
    assert [table.count() for table in (*star.read(), star.waiting())] == [
        1,
        1,
        1,
        1,
        1,
    ]
    for _ in range(2):
        star.update(AUGUST, august_inputs)
    assert [table.count() for table in (*star.read(), star.rejected())] == [
        2,
        1,
        2,
        2,
        1,
    ]
    assert_rows(
        star.history(),
        [(JULY, 1, 1, 1, 1, 1, 0, 10.0), (AUGUST, 2, 2, 0, 1, 2, 1, 20.0)],
    )


def test_failed_overwrite_leaves_complete_dimension(spark, tmp_path):
    star_store = StarStore(spark, str(tmp_path))
    old, new = ([(1, borough, "N1", "Oak", "")] for borough in ("North", "South"))
    star_store.write("locations", create_df(spark, schemas.LOCATIONS, old))
    for failing_call, expected in ((1, old), (2, new)):
        with stopping(store, "write_table", at_call=failing_call), pytest.raises(
            Stopped
        ):
            star_store.replace("locations", create_df(spark, schemas.LOCATIONS, new))
        assert_rows(star_store.read("locations"), expected)
    assert_rows(
        star_store.write("locations", create_df(spark, schemas.LOCATIONS, old)), old
    )
    assert (
        spark.read.parquet(str(tmp_path / "locations")).columns
        == schemas.LOCATIONS.names
    )


def test_reprocessing_month_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    inputs = RawInputs.from_tables(SourceTables(spark, awkward_dir))
    star = backfill.MonthlyStar(spark, str(tmp_path))
    star.backfill(inputs)
    counts_before = dict(
        collect_sorted_rows(star.summary().select("month_start", "trip_rows"))
    )
    star.backfill(
        inputs._replace(trips=inputs.trips.limit(0)), Period.parse("2018-07"), redo=True
    )
    assert counts_before[JULY] > 0
    assert dict(
        collect_sorted_rows(star.summary().select("month_start", "trip_rows"))
    ) == counts_before | {JULY: 0}


def test_reloaded_delivery_replaces_only_its_own_rows(spark, tmp_path):
    delivery_table = monthly.TripDeliveryTable(spark, str(tmp_path))

    def load_delivery(month, *pickups):
        delivery_table.load(
            create_df(spark, schemas.TRIP_FILE, list(map(trip, pickups))), month
        )

    load_delivery(AUGUST, july(800), july(1), july(-5), "no clock")
    load_delivery(JULY, july(1), july(1))
    assert_rows(
        delivery_table.summary().drop("revenue"),
        [
            (JULY, JULY, 2),
            *((AUGUST, month, 1) for month in (JUNE, JULY, AUGUST, None)),
        ],
    )
    with stopping(monthly, "write_partitioned", afterwards=True), pytest.raises(
        Stopped
    ):
        load_delivery(AUGUST, july(2), july(801))
    assert delivery_table.trips().count() == 5
    assert_rows(
        delivery_table.quarantine().select("pu_date", "file_month"),
        [("no clock", AUGUST)],
    )
    load_delivery(AUGUST, july(2), july(801))
    assert_rows(
        delivery_table.trips().select("file_month", "pickup_month", "pu_date"),
        [(JULY, JULY, july(1))] * 2
        + [(AUGUST, JULY, july(2)), (AUGUST, AUGUST, july(801))],
    )
    assert delivery_table.quarantine().isEmpty()


def test_upsert_is_unaffected_by_batching_order_replays_or_failures(
    spark, awkward_dir, tmp_path
):
    readings = rows.read_rows(awkward_dir, "sensor_readings")
    random.Random(3).shuffle(readings)
    batches = [
        create_df(spark, schemas.DELIVERED_READINGS, readings[i::3]) for i in range(3)
    ]
    table = upsert.CurrentReadingsTable(spark, str(tmp_path))
    table.merge(batches[2], "2")
    rows_before = collect_sorted_rows(table.read())
    with stopping(ManifestLog, "commit"), pytest.raises(Stopped):
        table.merge(batches[0], "0")
    assert_rows(table.read(), rows_before)

    for i in (0, 1, 2):
        table.merge(batches[i], str(i))
    assert_matches_sql(table.read(), awkward_dir, "readings_upsert")
    reading_keys = run_duckdb_query(awkward_dir, "surrogate_key").select(
        ["sensor_id", "time_id"]
    )
    rejected_count = sum(None in row for row in collect_sorted_rows(reading_keys))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == rejected_count


def test_locations_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = refresh.locations_refresh(spark, awkward_dir, str(tmp_path))
    remaining = collect_sorted_rows(
        first_df.filter("change != 'deleted'").select(*schemas.LOCATIONS.names)
    )
    assert first_df.select("change").distinct().count() == 4

    second_df = refresh.locations_refresh(spark, awkward_dir, str(tmp_path))
    assert_rows(second_df.select("change"), [("unchanged",)] * len(remaining))
    assert_rows(StarStore(spark, str(tmp_path)).read("locations"), remaining)


def test_every_line_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    quarantine.quarantine_bad_lines(spark, awkward_dir, str(tmp_path))
    quarantined_df = quarantine.quarantine_bad_lines(spark, awkward_dir, str(tmp_path))
    for source, table in (
        ("trips", "trip_file_lines"),
        ("readings", "reading_file_lines"),
    ):
        accepted_df = spark.read.parquet(str(tmp_path / source / "verdict=accepted"))
        schema = quarantine.LINE_FORMATS[source].schema
        assert accepted_df.select(*schema.names).schema == schema
        combined_df = accepted_df.unionByName(
            quarantined_df.filter(quarantined_df.source == source),
            allowMissingColumns=True,
        )
        lines = [
            (row["file_name"], row["line_no"])
            for row in rows.read_rows(awkward_dir, table)
        ]
        assert_rows(
            combined_df.select("file_name", "line_no"),
            [line for line in lines if line[1] > 1],
        )
