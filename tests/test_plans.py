"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from fareweather.catalog import jobs
from fareweather.operators import joins
from fareweather.plans.star.builders import build_star
from fareweather.plans.star.staging import InputFiles, RawInputs
from tests import rows
from tests.compare import assert_matches_sql, get_physical_plan

# Jobs that join a lookup to unaggregated fact rows.
LOOKUP_JOINS = [
    "project_rename",
    "fact_temperatures_month_day_hour",
    "join_reading_location",
    "trip_loss_audit",
    "trip_rule_violations",
    "trip_pickup_temperature",
    "sensor_peer_outliers",
]
LOOKUP_STEPS = [
    "json_rows_scan",
    "array_position_get",
    "split_string",
    "explode_zone_names",
    "explode_nta_names",
    "join_name_crosswalk",
]


@pytest.mark.parametrize("name", LOOKUP_JOINS)
def test_small_lookup_uses_broadcast_join(spark, setting, awkward_dir, name):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(jobs()[name](spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", LOOKUP_JOINS)
def test_large_lookup_uses_shuffle_join_with_same_result(
    spark, setting, monkeypatch, awkward_dir, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result_df = jobs()[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, awkward_dir, name)


@pytest.mark.parametrize("name", LOOKUP_STEPS)
def test_lookup_steps_do_not_scan_fact_tables(spark, awkward_dir, name):
    files = jobs()[name](spark, awkward_dir).inputFiles()
    assert not any("taxi_trips" in file or "sensor_readings" in file for file in files)


def test_trips_by_temperature_band_scans_trips_once_with_column_pruning(
    spark, awkward_dir
):
    plan = get_physical_plan(jobs()["trips_by_temperature_band"](spark, awkward_dir))
    assert re.findall(r"ReadSchema: struct<(.*pu_date.*)>", plan) == [
        "pu_date:string,do_date:string,pu_location_id:bigint"
    ]


def test_column_is_parsed_once_and_other_filters_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(jobs()["sensor_gaps"](spark, awkward_dir))
    assert plan.count("regexp_replace") == 1
    assert re.search(r"PushedFilters: \[.*IsNotNull\(sensor_id\)", plan)


def test_csv_cast_codegen_stays_below_jit_method_size_limit(spark, setting, tmp_path):
    """The JVM does not JIT-compile methods over 8,000 bytes, which more than doubles load time."""
    setting("spark.sql.adaptive.enabled", False)
    inputs = RawInputs.from_files(spark, InputFiles.under(rows.write_files(tmp_path)))
    for df in (inputs.staged()["trips"], build_star(inputs).trips):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 7_400
