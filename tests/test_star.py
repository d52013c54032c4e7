"""Star schema tests: build rules against hand-calculated results, storage and previews."""

import json
import math
from collections import Counter

import pytest

from fareweather import Period
from fareweather.operators.checks import QualityError
from fareweather.period import STUDY_MONTH
from fareweather.plans.audits.gate import check_no_missing, quality_gate
from fareweather.plans.star import jobs, views
from fareweather.plans.star.builders import (
    StarConfig,
    build_locations,
    build_star,
    build_star_from_sources,
)
from fareweather.plans.star.staging import InputFiles, RawInputs
from fareweather.plans.star.store import SCHEMAS, StarStore
from fareweather.sources.tables import SourceTables
from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import (
    JULY_START_HOUR_KEY,
    NAN,
    make_nta,
    make_reading,
    trip,
    write_files,
    zone,
)

FIRST = JULY_START_HOUR_KEY
SECOND = JULY_START_HOUR_KEY + 1
LAST = JULY_START_HOUR_KEY + 743


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    input_dir = write_files(
        tmp_path_factory.mktemp("delivery"),
        zones=[
            zone(1, "Alder/Birch"),
            zone(2, "Cedar"),
            zone(3, "Cedar", service="Other/None"),
            zone(4, "Elm-Fir", "South"),
            zone(5, "Oak", "South"),
            zone(6, None, "South"),
        ],
        ntas=[
            make_nta("N1", "Alder-Birch"),
            make_nta("N2", "Cedar"),
            make_nta("N3", "Elm-Fir"),
            make_nta("N4", "Oak"),
        ],
        readings=[
            make_reading(date="7/01/2018", hour=0, code="N1", air_temp=70.0),
            make_reading(date="7/1/2018", hour=0, code="N2", air_temp=71.0),
            make_reading(date="7/01/2018", hour=1, code="N9", air_temp=72.0),
            make_reading(date="7/31/2018", hour=23, code="N4", air_temp=NAN),
            make_reading(date="7/01/2019", hour=0, code="N4", air_temp=80.0),
            make_reading(date="8/01/2018", hour=0, code="N1", air_temp=73.0),
            make_reading(date="6/30/2018", hour=24, code="N1", air_temp=74.0),
        ],
        trips=[
            dict.fromkeys(trip()),
            trip("7/1/2018 0:05", "07/01/2018 01:10:30", origin=1),
            trip("7/31/2018 23:50", "8/1/2018 0:10", origin=2),
            trip("7/1/2017 0:05", "7/1/2017 0:20", origin=3),
            trip("6/30/2018 23:55", "7/1/2018 0:10", origin=4),
            trip("7/1/2018 1:30", "7/1/2018 2:05", origin=5),
            trip("7/1/2018 1:30", "7/1/2018 0:05", origin=None),
        ],
    )
    return InputFiles.under(input_dir)


@pytest.fixture(scope="module")
def inputs(spark, files):
    return RawInputs.from_files(spark, files)


def test_dimensions(inputs):
    star = build_star(inputs)
    assert_rows(
        star.times,
        [
            (2018, 7, 1, 1, 0, FIRST),
            (2018, 7, 1, 1, 1, SECOND),
            (2018, 7, 31, 3, 23, LAST),
        ],
    )
    assert_rows(
        star.locations.drop("service_zone"),
        [
            (1, "North", "N1", "Alder"),
            (1, "North", "N1", "Birch"),
            (2, "North", "N2", "Cedar"),
            (3, "North", "N2", "Cedar"),
            (5, "South", "N4", "Oak"),
        ],
    )


def test_build_locations_accepts_borough_as_extra_join_key(inputs):
    locations_df = build_locations(inputs.zones, inputs.ntas, also_on=["boro_name"])
    assert_rows(locations_df.select("location_id"), [(1,), (1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("rules", "more_trips", "more_temperatures"),
    [
        (StarConfig(distinct_links=True), [], []),
        (StarConfig(), [], [(FIRST, 1, 70.0)]),
        (
            StarConfig(year_blind=True),
            [(2, LAST, FIRST), (3, FIRST, FIRST)],
            [(FIRST, 1, 70.0), (FIRST, 5, 80.0)],
        ),
        (
            StarConfig(Period.parse("2018-07:2018-08"), distinct_links=True),
            [(2, LAST, LAST + 1)],
            [(LAST + 1, 1, 73.0)],
        ),
    ],
    ids=["distinct_links", "default", "year_blind", "two_months"],
)
def test_facts(inputs, rules, more_trips, more_temperatures):
    star = build_star(inputs, rules)
    assert_rows(
        star.trips.select("pu_location_id", "pu_date_id", "do_date_id"),
        [(1, FIRST, SECOND), (None, SECOND, FIRST), *more_trips],
    )
    assert_rows(
        star.temperatures.drop("install_type"),
        [
            (FIRST, 1, 70.0),
            (FIRST, 2, 71.0),
            (FIRST, 3, 71.0),
            (LAST, 5, NAN),
            *more_temperatures,
        ],
    )


def test_year_blind_matching_requires_single_month():
    with pytest.raises(ValueError, match="one calendar month"):
        StarConfig(Period.parse("2018-07:2019-07"), year_blind=True)


def test_build_overwrites_tables_even_when_quality_check_fails(
    spark, files, inputs, tmp_path
):
    route_store = StarStore(spark, str(tmp_path), by_route=True)
    jobs.build_from_files(files, route_store, StarConfig(year_blind=True))
    assert (tmp_path / "trips/pu_location_id=3/do_location_id=2").is_dir()

    store = StarStore(spark, str(tmp_path))
    assert_rows(
        jobs.build_from_files(files, store, StarConfig()),
        [
            ("times", 3, 0, None, False),
            ("locations", 5, 0, None, True),
            ("trips", 2, 1, 20.0, False),
            ("temperatures", 5, 1, 282.0, False),
        ],
    )
    partition_dirs = {
        file.parent.relative_to(tmp_path).as_posix()
        for file in tmp_path.rglob("*.parquet")
    }
    assert {path.rpartition("=")[0] for path in partition_dirs} == {
        "times/weekday",
        "locations/service_zone",
        "trips/pu_location_id",
        "temperatures/location_id",
    }
    for (name, stored_df), expected_df in zip(
        store.read_star()._asdict().items(), build_star(inputs)
    ):
        assert stored_df.schema == SCHEMAS[name]
        assert_rows(stored_df, collect_sorted_rows(expected_df))


def test_enforced_quality_gate_lists_failed_checks_in_error(spark, awkward_dir):
    with pytest.raises(QualityError, match="no_missing of trips .* row_count of times"):
        quality_gate(spark, awkward_dir, enforce=True)


def test_missing_value_check_accepts_column_subset(spark, awkward_dir):
    report = check_no_missing(
        spark, awkward_dir, columns={"trips": ["pu_date_id", "do_date_id"]}
    )
    assert_rows(report, [("no_missing", "trips", 0, 0, True)])


def _as_json_cell(cell):
    if isinstance(cell, float) and not math.isfinite(cell):
        return json.dumps(cell)
    return cell


def test_previews_contain_table_rows_with_all_columns(spark, awkward_dir):
    preview = views.preview_tables(spark, awkward_dir).collect()
    for name, table in (
        build_star_from_sources(SourceTables(spark, awkward_dir), STUDY_MONTH)
        ._asdict()
        .items()
    ):
        table_preview = [row for row in preview if row.table_name == name]
        assert sorted(row.row_no for row in table_preview) == [1, 2, 3, 4, 5]
        records = [json.loads(row.row_json) for row in table_preview]
        assert all(list(record) == table.columns for record in records)
        row_counts = Counter(
            tuple(map(_as_json_cell, row)) for row in collect_sorted_rows(table)
        )
        assert Counter(tuple(record.values()) for record in records) <= row_counts


def test_previews_cover_all_staged_inputs(spark, awkward_dir):
    preview = views.preview_rows(spark, awkward_dir, repeatable=True).collect()
    staged = RawInputs.from_tables(SourceTables(spark, awkward_dir)).staged()
    assert views.preview_rows(spark, awkward_dir, repeatable=True).collect() == preview
    assert Counter(row.table_name for row in preview) == dict.fromkeys(staged, 5)
    assert all(
        list(json.loads(row.row_json)) == staged[row.table_name].columns
        for row in preview
    )
