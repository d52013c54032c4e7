"""Tests that cleansing shuffles only the rows it needs to compare. All rows are synthetic."""

from fareweather import schemas
from fareweather.plans.loads.cleanse import classify_readings, classify_trips
from fareweather.sources.tables import SourceTables
from tests import rows
from tests.compare import assert_rows, count_shuffled_rows
from tests.rows import july, make_reading, trip, zone


def test_trips_without_duplicates_or_voids_are_not_shuffled(spark, setting, tmp_path):
    setting("spark.sql.adaptive.enabled", False)
    void_amounts = {name: -trip()[name] for name in schemas.AMOUNT_COLUMNS}
    trips = [trip(july(hour), july(hour + 1)) for hour in range(500)]
    trips += [
        trip("07/01/2018 00:00:30", july(1)),
        trip("7/01/2018 02:00", july(3), **void_amounts),
    ]
    trips += [trip(**void_amounts), trip("no clock"), trip(origin=9)]
    data_dir = rows.write_tables(
        tmp_path, taxi_trips=trips, taxi_zones=[zone(1, "A"), zone(2, "B")]
    )
    tables = SourceTables(spark, data_dir)
    classified_df = classify_trips(tables.trips(), tables.zones())
    assert count_shuffled_rows(classified_df) < 20
    single_row_outcomes = [
        (outcome, 1) for outcome in ("bad_time", "repeat", "implausible", "cancelled")
    ]
    assert_rows(
        classified_df.groupBy("outcome").count(),
        [*single_row_outcomes, ("void", 2), ("kept", 499)],
    )


def test_readings_without_duplicates_are_not_shuffled(spark, setting, tmp_path):
    setting("spark.sql.adaptive.enabled", False)
    readings = [make_reading(july(hour), float(max(hour, 5))) for hour in range(500)]
    readings.append(
        make_reading(july(9), 1.5, date="07/01/2018", delivered_at=july(99))
    )
    tables = SourceTables(spark, rows.write_tables(tmp_path, sensor_readings=readings))
    classified_df = classify_readings(tables.readings())
    assert count_shuffled_rows(classified_df) < 20
    assert classified_df.filter("outcome = 'kept'").count() == 494
    assert_rows(
        classified_df.filter("outcome <> 'kept'").select("outcome", "air_temp"),
        [("stuck", 5.0)] * 6 + [("superseded", 9.0)],
    )
