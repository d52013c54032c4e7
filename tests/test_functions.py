"""Tests for timestamp parsing, cell parsing, name splitting and periods."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather import Period
from fareweather.functions import clock, names, stats, values
from tests.brute_force import parse_time
from tests.compare import assert_rows, create_df
from tests.rows import BAD_DATES, BAD_NUMBERS, BAD_TIMES, INF, JULY_START_HOUR_KEY, NAN


@pytest.fixture(scope="module")
def spellings():
    """Timestamp strings mixing valid and invalid parts, including hours DST skips or repeats."""
    parts = product(
        ["2", "3", "03", "11", "0", "13"],
        ["4", "04", "11", "29", "31"],
        ["2018", "2020", "0001", "1969", "9999", "218"],
        [
            "0:00",
            "1:30",
            "02:30",
            "23:59:59",
            "24:00",
            "2:60",
            "2:3",
            "2:30:",
            "2:30\n",
        ],
    )
    return [
        *BAD_TIMES,
        *(f"{month}/{day}/{year} {time}" for month, day, year, time in parts),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("ansi", [True, False])
def test_timestamp_parsing_ignores_time_zone_and_ansi_mode(
    spark, setting, spellings, zone, ansi
):
    setting("spark.sql.session.timeZone", zone)
    setting("spark.sql.ansi.enabled", ansi)
    input_df = create_df(spark, "text string", [(text,) for text in spellings])
    parsed_df = input_df.select(
        "text",
        clock.parse_minute("text"),
        clock.parse_hour_prefix(clock.extract_hour_prefix("text")),
        clock.hour_start(clock.hour_key(clock.parse_minute("text"))),
    )
    times = ((text, parse_time(text)) for text in spellings)
    assert_rows(
        parsed_df,
        [(text, ts, *[ts and ts.replace(minute=0)] * 2) for text, ts in times],
    )


def test_hour_prefix_variants_are_complete_and_round_trip(spark, spellings):
    valid_rows = [(text,) for text in spellings if parse_time(text)]
    key = clock.hour_key(clock.parse_minute("text"))
    prefixes_df = create_df(spark, "text string", valid_rows).select(
        key.alias("key"), clock.extract_hour_prefix("text").alias("own")
    )
    variants_df = prefixes_df.withColumn(
        "all", F.array(*clock.hour_prefix_variants("key"))
    )
    assert variants_df.filter(~F.array_contains("all", F.col("own"))).isEmpty()
    round_trip_key = clock.hour_key(clock.parse_hour_prefix("each"))
    exploded_df = variants_df.withColumn("each", F.explode("all"))
    assert exploded_df.filter(~round_trip_key.eqNullSafe(F.col("key"))).isEmpty()


def test_date_parsing_is_strict(spark):
    july_4 = date(2018, 7, 4)
    valid = {"7/4/2018": july_4, "07/04/2018": july_4, "2/29/2020": date(2020, 2, 29)}
    expected = list(
        (dict.fromkeys([*BAD_DATES, "2/29/2018", "7/4/2018\n"]) | valid).items()
    )
    input_df = create_df(spark, "text string", [(text,) for text, _ in expected])
    assert_rows(input_df.select("text", clock.parse_day("text")), expected)


def test_derives_calendar_parts_from_hour_key(spark):
    keys_df = create_df(
        spark, "key long", [(JULY_START_HOUR_KEY,), (JULY_START_HOUR_KEY + 743,), (-1,)]
    )
    parts_df = keys_df.select(
        *clock.calendar_parts("key").values(), clock.day_slot("key")
    )
    assert_rows(
        parts_df,
        [(2018, 7, 1, 1, 0, 24), (2018, 7, 31, 3, 23, 23), (1969, 12, 31, 4, 23, 23)],
    )


def test_durations_ignore_daylight_saving(spark):
    times = [(datetime(2018, 3, 11, 1, 30), datetime(2018, 3, 11, 3, 30))]
    trips_df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", times)
    durations_df = trips_df.select(
        clock.minutes_between("a", "b"), clock.minutes_between("b", "a")
    )
    assert_rows(durations_df, [(120, -120)])


def test_parse_cell_accepts_only_valid_numeric_literals(spark):
    expected = [
        ("7", 7, 7, 7.0),
        ("+07", 7, 7, 7.0),
        ("-2147483648", -(2**31), -(2**31), -(2.0**31)),
        ("2147483648", None, 2**31, 2.0**31),
        ("9" * 22, None, None, 1e22),
        ("7.", None, None, 7.0),
        ("7.0", None, None, 7.0),
        ("-.5E+1", None, None, -5.0),
        ("NaN", None, None, NAN),
        *(
            (text, None, None, None)
            for text in (*BAD_NUMBERS, "", None, "\t1", "1\n", "\x7f1")
        ),
    ]
    target_schema = StructType.fromDDL("i int, l long, d double")
    input_rows = [row[:1] * 4 for row in expected]
    cells_df = create_df(spark, "text string, i string, l string, d string", input_rows)
    assert_rows(
        cells_df.select("text", *map(values.parse_cell, target_schema)), expected
    )


def test_null_and_nan_count_as_missing(spark):
    rows = [(NAN, "NaN"), (INF, ""), (None, None), (1.0, "x")]
    cells_df = create_df(spark, "d double, s string", rows)
    result_df = cells_df.select(
        values.missing_cells(cells_df.schema), values.finite_or_null("d")
    )
    assert_rows(result_df, [(1, None), (0, None), (2, None), (0, 1.0)])


def test_name_delimiters_are_literal(spark):
    name = F.lit(" Élm.OAK | /..")
    raw = names.split_name(name, ".")
    normalised = names.split_and_normalise_name(name, ".", "|", "/")
    parts_df = spark.range(1).select(raw, normalised)
    assert tuple(parts_df.first()) == ([" Élm", "OAK | /", "", ""], ["Élm", "oak"])


def test_temperature_bands_tolerate_floating_point_error(spark):
    expected = [(84.9999999, 85), (84.99999, 80), (-0.1, -5), (0.0, 0)]
    temperatures_df = create_df(spark, "t double", [row[:1] for row in expected])
    assert_rows(temperatures_df.select("t", stats.temperature_band("t")), expected)


def test_period_parsing_and_properties():
    july = Period.parse("2018-07")
    assert (july.hours, july.first_hour, july.weekend_days) == (
        744,
        JULY_START_HOUR_KEY,
        9,
    )
    assert Period.month(2020, 2).days == 29
    assert Period.parse("2018-11:2018-12") == Period(
        date(2018, 11, 1), date(2019, 1, 1)
    )
    assert (
        july.within_one_month and not Period.parse("2018-06:2018-07").within_one_month
    )
    for invalid_period in ("2018", "2018-13", "2018-08:2018-07"):
        with pytest.raises(ValueError):
            Period.parse(invalid_period)
