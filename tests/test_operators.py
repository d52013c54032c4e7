"""Tests comparing the generic operators with hand-computed or brute-force results."""

import random
from statistics import median, median_low

import pytest
from pyspark.sql import functions as F

from fareweather.operators import checks, joins, ranks, series
from fareweather.operators.nearest_names import find_nearest_names
from fareweather.operators.regression import fit_linear
from tests.brute_force import edit_distance
from tests.compare import assert_rows, get_physical_plan, create_df
from tests.rows import INF, NAN

SERIES_SCHEMA = "key string, hour long, value double"


def test_interpolation_fills_only_short_gaps(spark):
    measured_rows = [("a", 0, 0.0), ("a", 3, 3.0), ("a", 7, 0.0), ("b", 1, 5.0)]
    df = create_df(spark, SERIES_SCHEMA, measured_rows)
    filled_df = series.interpolate(df, ["key"], "hour", "value", longest_gap=2)
    interpolated_rows = [("a", 1, 1.0, True), ("a", 2, 2.0, True)]
    assert_rows(filled_df, [(*row, False) for row in measured_rows] + interpolated_rows)


def test_forward_fill_stops_at_next_value_or_max_age(spark):
    df = create_df(spark, SERIES_SCHEMA, [("a", 0, 1.0), ("a", 2, 2.0)])
    filled_df = series.forward_fill(df, ["key"], "hour", hours=2).select(
        "hour", "known_at"
    )
    assert_rows(filled_df, [(0, 0), (1, 0), (2, 2), (3, 2), (4, 2)])


def test_interpolate_from_neighbours_excludes_current_row(spark):
    df = create_df(
        spark,
        SERIES_SCHEMA,
        [("a", 0, 0.0), ("a", 1, None), ("a", 4, 8.0), ("b", 0, 1.0)],
    )
    estimates_df = df.select(
        "key",
        "hour",
        series.interpolate_from_neighbours(F.col("value"), ["key"], "hour"),
    )
    assert_rows(
        estimates_df, [("a", 0, 8.0), ("a", 1, 2.0), ("a", 4, 0.0), ("b", 0, None)]
    )


@pytest.mark.parametrize("bucketed", [False, True])
def test_medians_are_exact(spark, bucketed):
    rng = random.Random(1)
    sizes = {None: 500, 1: 1, 2: 2, 3: 7, 4: 8}
    groups = {
        key: [rng.randrange(-40, 40) / 8 for _ in range(n)] for key, n in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        create_df(spark, "key int, value double", rows).groupBy("key", "value").count()
    )
    bucket = F.floor("value") if bucketed else None
    totals_df = ranks.with_running_total(
        histogram_df, ["key"], "value", "count", bucket=bucket
    )
    assert_rows(
        totals_df.groupBy("key").agg(
            ranks.median("value"), ranks.lower_median("value")
        ),
        [(key, median(values), median_low(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("candidates", [0, 2, 60])
def test_find_nearest_names_matches_brute_force(spark, candidates):
    rng = random.Random(candidates)

    def generate_names(num_entities):
        lengths = [1, 2, 5, 9, 10, 11, 16, 17, 40]
        return [
            (entity_id, "".join(rng.choices("abcdeé🌲 ", k=rng.choice(lengths))))
            for entity_id in range(num_entities)
            for _ in range(rng.choice([1, 2]))
        ]

    candidate_rows = generate_names(candidates)
    query_rows = generate_names(25) + [
        (100 + entity_id, f"x{name[:3]}{name[4:]}")
        for entity_id, name in candidate_rows[:20]
    ]
    expected = []
    for query_id in {entity_id for entity_id, _ in query_rows}:
        query_names = [name for entity_id, name in query_rows if entity_id == query_id]
        pairs = sorted(
            (edit_distance(a, b), candidate)
            for a in query_names
            for candidate, b in candidate_rows
        )
        min_distances = {candidate: distance for distance, candidate in reversed(pairs)}
        top_matches = sorted(
            min_distances, key=lambda candidate: (min_distances[candidate], candidate)
        )[:3]
        expected += [
            (query_id, match_id, min_distances[match_id], rank)
            for rank, match_id in enumerate(top_matches, 1)
        ]

    result_df = find_nearest_names(
        create_df(spark, "seeker int, name string", query_rows * 2),
        create_df(spark, "candidate int, name string", candidate_rows),
        3,
    )
    assert_rows(result_df, expected)


def test_lookup_is_broadcast_only_below_size_threshold(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    for width, expect_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(20).withColumn("text", F.repeat(F.lit("x"), width))
        joined_df = spark.range(100).join(joins.materialize_lookup(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == 20


def test_linear_fit_recovers_coefficients_and_ignores_zero_weight_rows(spark):
    rows = [(x, z, 3.0 + 2 * x - z, 1.0) for x in range(6) for z in range(4)] + [
        (1, 1, 99.0, 0.0)
    ]
    df = create_df(spark, "x int, z int, y double, weight double", rows)
    fit = fit_linear(df, F.array("x", "z"), 2, F.col("y"), F.col("weight"), ridge=1e-9)
    assert (fit.intercept, *fit.coefficients) == pytest.approx((3, 2, -1))


def test_quality_checks_cover_all_columns_and_report_all_failures(spark):
    schema = "first int, text string, last double"
    tables = {
        "sound": create_df(spark, schema, [(1, "NaN", INF), (1, "", 0.0)]),
        "holed": create_df(spark, schema, [(None, "a", NAN)]),
    }
    report_df = checks.build_check_report(
        checks.summarise_tables(tables), {"sound": 2, "holed": 3}
    )
    with pytest.raises(checks.QualityError) as exc_info:
        checks.enforce(report_df)
    assert str(exc_info.value) == (
        "quality checks failed: no_missing of holed is 2, expected 0; "
        "row_count of holed is 1, expected 3"
    )
    assert len(exc_info.value.report) == 4
    checks.enforce(report_df.filter(F.col("table_name") == "sound"))
