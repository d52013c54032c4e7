"""Tests for detecting duplicates without shuffling unique rows. All trips are synthetic."""

from itertools import product

from fareweather.operators import joins
from fareweather.plans.audits.deliveries import duplicate_trips
from tests import rows
from tests.compare import assert_matches_sql, assert_rows, count_shuffled_rows
from tests.rows import NAN, july, trip


def test_unique_trips_are_excluded_from_full_row_shuffle(spark, setting, tmp_path):
    setting("spark.sql.adaptive.enabled", False)
    trips = [trip(july(hour), july(hour + 1)) for hour in range(500)]
    duplicates_df = duplicate_trips(
        spark, rows.write_tables(tmp_path, taxi_trips=[*trips, trips[7]])
    )
    assert count_shuffled_rows(duplicates_df) == 1
    assert_rows(duplicates_df.select("pu_date", "copies"), [(july(7), 2)])


def test_detects_duplicates_across_formats_and_ignores_hash_collisions(spark, tmp_path):
    parts = product(
        ["7", "07"], ["1", "01"], ["0", "00", "5", "05", "10"], ["", ":00", ":59"]
    )
    trips = [
        trip(pickup, vendor_id=i)
        for i, (month, day, hour, seconds) in enumerate(parts)
        for pickup in (f"{month}/{day}/2018 {hour}:00{seconds}", july(int(hour)))
    ]
    trips += [trip(extra=extra) for extra in (0.0, -0.0, NAN, -NAN, None, None)]
    # Spark's hash skips nulls, so these two distinct trips have the same hash.
    colliding_trips = [trip(extra=None, mta_tax=3.0), trip(extra=3.0, mta_tax=None)]
    duplicates_df = duplicate_trips(
        spark, rows.write_tables(tmp_path, taxi_trips=trips + colliding_trips)
    )
    assert_rows(duplicates_df.select("copies"), [(2,)] * (len(trips) // 2))


def test_detects_duplicates_above_broadcast_threshold(
    spark, setting, monkeypatch, awkward_dir
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        duplicate_trips(spark, awkward_dir), awkward_dir, "duplicate_trips"
    )
