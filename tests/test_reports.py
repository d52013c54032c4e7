"""Report tests on two small, hand-calculated synthetic datasets, plus reconciliation checks."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from statistics import correlation, linear_regression, mean

import pytest

from fareweather import schemas
from fareweather.catalog import jobs
from fareweather.plans.loads.cleanse import cleanse_trips_and_readings
from fareweather.plans.sensors.areas import sensor_area_check
from tests import rows
from tests.compare import assert_rows
from tests.rows import JULY, NAN, export, july, make_nta, make_reading, trip, zone

# 1 July 2018 was a Sunday. Zone 1 has these temperatures and pickups in the hours with a reading.
HOURS = [0, 1, 2, 24, 144, 168]
DEGREES = [86, 88, 90, 70, 84, 82]
PICKUPS = [3, 0, 1, 0, 0, 1]
VALID_TABLES = {
    "taxi_zones": [
        zone(1, "Oak/Ash"),
        zone(2, "Elm", "South", "Outer"),
        zone(3, "Yew"),
    ],
    "nta_files": [export(make_nta("N1", "Oak-Ash"), make_nta("N2", "Elm"))],
    "sensor_readings": [
        *(
            make_reading(july(hour), float(degrees))
            for hour, degrees in zip(HOURS, DEGREES)
        ),
        make_reading(july(0), 80.0, "S2", "N2", boro_name="South"),
    ],
    "taxi_trips": [
        trip(july(0.1), july(0.5)),
        trip(july(0.1), july(0.5)),
        trip(july(0.25), july(1.25)),
        trip(july(2), july(2.5), 1, 3),
        trip(july(5), july(5.5)),
        trip(july(24), july(24.1), 2, 1),
        trip(july(168), july(168.5)),
        trip("no clock", july(0.5), 9),
    ],
}
VOID_AMOUNTS = {name: -trip()[name] for name in schemas.AMOUNT_COLUMNS}
FAULTY_TABLES = VALID_TABLES | {
    "sensor_readings": [
        *(make_reading(july(hour), 70.0, "stuck") for hour in range(6)),
        make_reading(july(0), 72.0, "moved"),
        make_reading(july(3), 78.0, "moved", "N2"),
        make_reading(july(0), 81.0, "hot", install_type="wall"),
        make_reading(july(1), 60.0, "hot", "N2"),
        make_reading(july(1), NAN, "hot", "N2", delivered_at=july(99)),
        make_reading(july(0), 50.0, None, None),
    ],
    "taxi_trips": [
        *[trip()] * 2,
        trip(passenger_count=2),
        trip(**VOID_AMOUNTS),
        trip(july(1), july(2), **VOID_AMOUNTS),
        trip(july(2), july(1)),
        trip("no clock"),
    ],
}

# Report name -> (SQL filter, expected rows after filtering).
EXPECTED_ON_VALID_TABLES = {
    "trips_by_temperature_band": (
        "true",
        [(70, 1, 0, 0.0), (80, 3, 1, 1 / 3), (85, 2, 3, 1.5), (90, 1, 1, 1.0)],
    ),
    "demand_temperature_correlation": (
        "true",
        [
            (1, 6, mean(DEGREES), 5 / 6)
            + (
                linear_regression(DEGREES, PICKUPS).slope,
                correlation(DEGREES, PICKUPS),
            ),
            (2, 1, 80.0, 0.0, None, None),
        ],
    ),
    "lagged_temperature_correlation": (
        "lag_hours = 3",
        [
            ("North", 3, 6, correlation(DEGREES, [0, 0, 1, 0, 0, 0])),
            ("South", 3, 1, None),
        ],
    ),
    "trip_traits_by_temperature_band": (
        "true",
        [
            (band, trips, 2.0, 0.0, 1.0, 0.125)
            for band, trips in ((80, 1), (85, 3), (90, 1))
        ],
    ),
    "hot_spell_demand": ("true", [(1, july(0), july(2), 3, 90.0, 4)]),
    "zone_hour_demand_weather": (
        "location_id = 2 OR pickups > 1",
        [(1, july(0), 86.0, 1, 3, 30.0), (2, july(0), 80.0, 1, 0, None)]
        + [(2, july(24), None, 0, 1, 10.0)],
    ),
    "zone_temperature_fill": (
        "hour(hour_start) = 1",
        [
            (i, july(1), level, 88.0, 1)
            for i, level in enumerate(["zone", "city", "borough"], 1)
        ],
    ),
    "trip_pickup_temperature": (
        "hour(pu_time) = 5 OR pu_location_id = 2",
        [(july(5), 1, 2, 10.0, july(2), 90.0), (july(24), 2, 1, 10.0, None, None)],
    ),
    "temperature_effect_model": (
        "true",
        [("North", 6, 0.5, 3**-0.5), ("South", 1, None, None)],
    ),
    "heat_island_ranking": ("true", [("N1", 1, 3.0, 3.0, 1), ("N2", 1, -3.0, -3.0, 2)]),
    "daily_temperature_summary": (
        "hours > 1",
        [("N1", JULY, 3, 86.0, 90.0, 88.0, 2, 3)],
    ),
    "sensor_gaps": (
        "gap_hours < 99",
        [("S1", july(3), july(23), 21), ("S1", july(145), july(167), 23)],
    ),
    "hourly_trip_counts": (
        "pickups <> 1",
        [(july(0), 1, 3, 2, 3), (july(1), 1, 0, 1, 0), (july(144), 7, 0, 0, 0)],
    ),
    "weekday_hour_profile": (
        "trips > 0",
        [
            ("Core", 1, 0, 2, 4, 2.0),
            ("Core", 1, 2, 1, 1, 1.0),
            ("Outer", 2, 0, 1, 1, 1.0),
        ],
    ),
    "zone_net_flow": (
        "location_id = 2 AND day(hour_start) < 3",
        [(2, july(0), 0, 3, 3, 3), (2, july(1), 0, 1, 1, 4), (2, july(5), 0, 1, 1, 5)]
        + [(2, july(24), 1, 0, -1, -1)],
    ),
    "trips_in_progress": (
        "trip_minutes NOT IN (0, 30)",
        [(july(0), 3, 15, 93), (july(1), 1, 0, 15), (july(24), 1, 0, 6)],
    ),
    "daily_demand_trend": (
        "location_id = 1",
        [(1, JULY, 5, 5 / 7, 0, None), (1, date(2018, 7, 8), 1, 1 / 7, 5, -0.8)],
    ),
    "demand_surges": ("true", [(1, july(0), 3, 1 / 8)]),
    "route_matrix": (
        "do_location_id = 2",
        [(1, 2, 5, 2.0, 5, 30, 60), (9, 2, 1, 2.0, 0, None, None)],
    ),
    "top_destinations_per_zone": (
        "pu_location_id = 1",
        [(1, 1, 2, "Oak/Ash", "Elm", 5, 5 / 6), (1, 2, 3, "Oak/Ash", "Yew", 1, 1 / 6)],
    ),
    "revenue_rollup": (
        "trips > 1",
        [("zone", "North", 1, 5, 40.0, 5.0, 0.0, 50.0)]
        + [("borough", "North", None, 5, 40.0, 5.0, 0.0, 50.0)]
        + [("all", None, None, 6, 48.0, 6.0, 0.0, 60.0)],
    ),
    "payment_mix_labelled": ("true", [(1, "card", 8, 1.0, 80.0, 8.0)]),
    "missing_hours": ("pickups > 0", [(july(5), 1, 1)]),
    "trip_loss_audit": (
        "true",
        [(JULY, "kept", 6, 60.0), (JULY, "bad_pickup_time", 1, 10.0)]
        + [(JULY, "pickup_hour_missing", 1, 10.0)],
    ),
    "reading_loss_audit": (
        "true",
        [("N1", 6, 0, 0, 0, 6, 1, 12, 6), ("N2", 1, 0, 0, 0, 1, 1, 1, 0)],
    ),
    "crosswalk_match_gain": (
        "mode <> 'normalised'",
        [("whole", 1, 1, 1, 1), ("split", 3, 2, 2, 7), ("same_borough", 2, 1, 1, 6)],
    ),
    "zone_coverage": (
        "location_id <> 2",
        [(1, "covered", 6, 1, 1, 1, 6), (3, "unlinked", 0, 1, 0, 0, 0)]
        + [(9, "unknown_id", 1, 0, 0, 0, 0)],
    ),
    "duplicate_trips": (
        "true",
        [(1, july(0.1), july(0.5), *list(trip().values())[3:-1], 2, JULY, JULY)],
    ),
    "row_count": (
        "true",
        [("times", 6), ("locations", 3), ("trips", 6), ("temperatures", 13)],
    ),
}
EXPECTED_ON_FAULTY_TABLES = {
    "sensor_peer_outliers": ("true", [("N1", july(0), "hot", 81.0, 72.0, 9.0, 3)]),
    "sensor_stuck_runs": ("true", [("stuck", july(0), july(5), 6, 70.0)]),
    "sensor_placement_history": (
        "sensor_id = 'moved'",
        [("moved", july(0), july(3), "N1", 1), ("moved", july(3), None, "N2", 1)],
    ),
    "sensor_gap_interpolation": (
        "interpolated",
        [("moved", july(1), 74.0, True), ("moved", july(2), 76.0, True)],
    ),
    "install_type_bias": ("true", [("pole", 0, 1, -10.0), ("wall", 0, 1, 10.0)]),
    "voided_trips": ("true", [(1, 1, 10.0, 1, 10.0)]),
    "trip_rule_violations": ("true", [(JULY, 1, 7, 1, 0, 2, 0, 0, 3)]),
    "trip_column_profile": (
        "column_name = 'total_amount'",
        [(JULY, "total_amount", 7, 0, 0, 2, 0, 2, -10.0, 10.0, 30 / 7)],
    ),
    "missing_per_column": (
        "nulls + nans > 0",
        [("temperatures", "air_temp", 19, 0, 1, 1)],
    ),
    "check_row_count": ("true", [("row_count", "times", 6, 744, False)]),
    "missing_total": ("missing_cells > 0", [("trips", 7, 4), ("readings", 12, 3)]),
    "is_missing": (
        "sensor_id IS NULL",
        [(*make_reading(july(0), 50.0, None, None).values(), "sensor_id,nta_code")],
    ),
    "conditional_value": ("total_amount < 0", [(JULY, 1, *VOID_AMOUNTS.values())] * 2),
    "quality_gate": (
        "NOT passed",
        [
            ("row_count", "times", 6, 744, False),
            ("no_missing", "temperatures", 1, 0, False),
        ],
    ),
}
EXPECTED_RESULTS = EXPECTED_ON_VALID_TABLES | EXPECTED_ON_FAULTY_TABLES


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Run all reports concurrently, since query planning dominates runtime on small tables."""
    valid_dir = rows.write_tables(tmp_path_factory.mktemp("sound"), **VALID_TABLES)
    faulty_dir = rows.write_tables(tmp_path_factory.mktemp("faulty"), **FAULTY_TABLES)

    def run_report(name):
        report = jobs()[name](
            spark, valid_dir if name in EXPECTED_ON_VALID_TABLES else faulty_dir
        )
        return report.filter(EXPECTED_RESULTS[name][0]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows(reports, name):
    assert_rows(reports[name].result(), EXPECTED_RESULTS[name][1])


@pytest.mark.parametrize(
    ("audit", "figure", "table"),
    [
        ("trip_loss_audit", "sum(trips) FILTER (WHERE outcome = 'kept')", "fact_trips"),
        ("reading_loss_audit", "sum(fact_rows)", "fact_temperatures"),
        (
            "crosswalk_match_gain",
            "sum(matches) FILTER (WHERE mode = 'split')",
            "dim_location",
        ),
    ],
)
def test_audit_reconciles_with_table_row_count(
    spark, awkward_dir, audit, figure, table
):
    (audit_count,) = jobs()[audit](spark, awkward_dir).selectExpr(figure).first()
    assert audit_count == jobs()[table](spark, awkward_dir).count() > 0


def test_year_blind_keys_incorrectly_match_trips_from_other_years(spark, tmp_path):
    other_year_trips = [trip("7/1/2017 0:10", "7/1/2017 1:10")] * 2 + [
        trip(july(0.1), "7/1/2041 2:00")
    ]
    unmatched_trip = trip("7/1/2017 9:00", "7/1/2017 9:30")
    trips = [*VALID_TABLES["taxi_trips"], *other_year_trips, unmatched_trip]
    data_dir = rows.write_tables(tmp_path, **VALID_TABLES | {"taxi_trips": trips})
    assert_rows(
        jobs()["year_blind_key_errors"](spark, data_dir),
        [
            (date(2017, 7, 1), date(2017, 7, 1), 2, 20.0),
            (JULY, date(2041, 7, 1), 1, 10.0),
        ],
    )


def test_trips_use_caller_supplied_payment_labels(spark, tmp_path):
    data_dir = rows.write_tables(
        tmp_path, taxi_trips=[trip(), trip(), trip(payment_type=7)]
    )
    assert_rows(
        jobs()["rows_to_table"](
            spark, data_dir, [(1, "plastic"), (2, "coins"), (7, "voucher")]
        ),
        [(JULY, 1, 1, "plastic", 10.0)] * 2 + [(JULY, 1, 7, "voucher", 10.0)],
    )


def test_cleansing_assigns_one_outcome_per_row_and_overwrites_output(spark, tmp_path):
    data_dir = rows.write_tables(tmp_path / "tables", **FAULTY_TABLES)
    output = tmp_path / "out"
    spark.range(5).write.parquet(str(output / "trips/verdict=kept"))
    trips = dict.fromkeys(
        ["bad_time", "repeat", "implausible", "cancelled", "kept"], (1, 10.0)
    )
    readings = {
        "rejected": (1, 50.0),
        "superseded": (1, 60.0),
        "no_temperature": (1, None),
    }
    readings |= {"stuck": (6, 420.0), "outlier": (1, 81.0), "kept": (2, 150.0)}
    assert_rows(
        cleanse_trips_and_readings(spark, data_dir, str(output)).drop("day"),
        [
            ("trips", outcome, *sums)
            for outcome, sums in (trips | {"void": (2, -20.0)}).items()
        ]
        + [("readings", outcome, *sums) for outcome, sums in readings.items()],
    )
    valid_df = spark.read.schema(schemas.DELIVERED_TRIPS).parquet(
        str(output / "trips/verdict=kept")
    )
    assert_rows(valid_df.select("pu_date", "total_amount"), [("7/1/2018 0:06", 10.0)])


def test_point_in_polygon_check_handles_holes_multipolygons_and_overlaps(
    spark, tmp_path
):
    def make_area(code, wkt):
        return [*make_nta(code, None)[:8], wkt, *make_nta(code, None)[9:]]

    ring = make_area(
        "B", "MULTIPOLYGON (((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2)))"
    )
    diamonds = make_area(
        "A", "MULTIPOLYGON(((7 3,9 5,7 7,5 5,7 3)),((2e1 0,21 1,20 2,19 1,20 0)))"
    )
    cases = [
        ((1.0, 2.0, "B"), ("confirmed", "B")),
        ((3.0, 3.0, "B"), ("outside", None)),
        ((6.0, 5.0, "B"), ("confirmed", "B")),
        ((6.0, 5.0, "b"), ("relocated", "A")),
        ((4.5, 5.0, "A"), ("relocated", "B")),
        ((20.0, 1.0, None), ("relocated", "A")),
        ((12.0, 1.0, "A"), ("outside", None)),
        ((1e300, -1e300, "C"), ("outside", None)),
        ((NAN, 1.0, "B"), ("no_position", None)),
    ]
    readings = [
        make_reading(sensor=str(i), code=code, longitude=x, latitude=y)
        for i, ((x, y, code), _) in enumerate(cases)
    ]
    files = [
        export(
            ring,
            ring,
            diamonds,
            make_area("C", None),
            make_area(None, ring[8]),
            make_area("D", "EMPTY"),
        )
    ]
    data_dir = rows.write_tables(
        tmp_path, sensor_readings=readings * 2, nta_files=files
    )
    expected = [
        (str(i), reported[2], *result, 2) for i, (reported, result) in enumerate(cases)
    ]
    assert_rows(sensor_area_check(spark, data_dir), expected)
