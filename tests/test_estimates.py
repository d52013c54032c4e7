"""Tests comparing sketch estimates with exact results, and name suggestions with brute force."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from fareweather.plans.audits.crosswalk import crosswalk_name_suggestions
from fareweather.plans.demand import sketches
from tests import brute_force, rows
from tests.compare import assert_rows, run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    totals_by_zone = defaultdict(list)
    for trip in rows.read_rows(data_dir, "taxi_trips"):
        if trip["total_amount"] is not None and math.isfinite(trip["total_amount"]):
            totals_by_zone[trip["pu_location_id"]].append(trip["total_amount"])
    actual = collect_sorted_rows(sketches.approx_fare_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        zone: len(totals) for zone, totals in totals_by_zone.items()
    }
    for zone, trip_count, *estimates in actual:
        sorted_totals = sorted(totals_by_zone[zone])
        tolerance = 0.005 * trip_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_totals, estimate) + 1
            max_rank = bisect_right(sorted_totals, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * trip_count
                <= max_rank + tolerance
            )


def test_distinct_routes_roll_up_from_stored_daily_sketches(spark, data_dir, tmp_path):
    routes_by_period = defaultdict(list)
    for trip in rows.read_rows(data_dir, "taxi_trips"):
        pickup = brute_force.parse_time(trip["pu_date"])
        route = trip["pu_location_id"], trip["do_location_id"]
        if pickup and None not in route:
            day = pickup.date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                routes_by_period[period].append(route)

    actual = collect_sorted_rows(
        sketches.approx_distinct_routes(spark, data_dir, str(tmp_path))
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: len(routes) for key, routes in routes_by_period.items()
    }
    for level, start, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(routes_by_period[level, start])), rel=0.05, abs=2
        )
    sketches_df = spark.read.parquet(str(tmp_path / "route_sketches"))
    assert_rows(
        sketches.estimate_distinct_routes(sketches_df).drop("routes"),
        [row[:3] for row in actual],
    )


def test_name_suggestions_are_top_three_codes_by_edit_distance(spark, data_dir):
    def tokenize(name):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), name or "")
        return {token.strip(" ") for token in re.split("[/-]", lowered)} - {""}

    tokens_by_code = defaultdict(set)
    for _, code, name in collect_sorted_rows(run_duckdb_query(data_dir, "ingest_ntas")):
        if code is not None and tokenize(name):
            tokens_by_code[code] |= tokenize(name)
    matched_ids = set(
        run_duckdb_query(data_dir, "dim_location")["location_id"].to_pylist()
    )
    pickup_ids = [
        trip["pu_location_id"] for trip in rows.read_rows(data_dir, "taxi_trips")
    ]
    expected = []
    for zone in rows.read_rows(data_dir, "taxi_zones"):
        location_id, zone_tokens = zone["location_id"], tokenize(zone["nta_name"])
        if zone_tokens and location_id not in matched_ids:
            distances = sorted(
                (
                    min(
                        brute_force.edit_distance(a, b)
                        for a in zone_tokens
                        for b in nta_tokens
                    ),
                    code,
                )
                for code, nta_tokens in tokens_by_code.items()
            )
            for rank, (distance, code) in enumerate(distances[:3], start=1):
                expected.append(
                    (location_id, rank, code, distance, pickup_ids.count(location_id))
                )
    assert expected
    assert_rows(crosswalk_name_suggestions(spark, data_dir), expected)
