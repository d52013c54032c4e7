"""Tests for source mixing: target sizes, full-copy upsampling and Pareto sampling."""

import random

import pytest
from pyspark.sql import functions as F

from fareweather.llm import queries
from fareweather.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.compare import collect_sorted_rows, create_df
from tests.llm import corpus
from tests.llm.corpus import generate_text

WORD_COUNT_SCHEMA = "doc_id long, source string, words long"
SOURCE_TEXT_SCHEMA = "doc_id long, source string, text string"


def run_allocation(spark, sizes_by_source, config, partitions=3, **options):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs_df = create_df(
        spark, WORD_COUNT_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    docs_df = docs_df.repartition(partitions)
    allocation_df = allocate_copies(
        docs_df, config, size=F.col("words"), identity=["doc_id"], **options
    )
    return (
        allocation_df.fillna("null", "source")
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def test_redistributes_excess_from_capped_sources(spark):
    # In code-point order the weights are B 3, a 1, é 2 and null 3. Of 1,500 words, B is capped at 100.
    # Splitting the other 1,400 by weight would exceed the null source's cap, so a and é share 900.
    sizes_by_source = {"a": [400], "B": [20, 30], "é": [300], None: [250, None]}
    allocation = run_allocation(spark, sizes_by_source, MixConfig((3, 1, 2), total=1.5))
    assert dict(zip(allocation.source, allocation.target)) == {
        "B": 100,
        "a": 300,
        "é": 600,
        "null": 500,
    }
    assert list(allocation.copies[allocation.source != "a"]) == [2] * 5


def test_samples_are_fixed_size_near_target_and_deterministic(spark):
    rng = random.Random(2)
    config = MixConfig({"hot": 5, "b": 1, None: 1}, total=0.6)
    doc_counts = {"hot": 6000, "b": 400, None: 900, "unlisted": 50}
    sizes_by_source = {
        s: [int(rng.lognormvariate(5, 1)) for _ in range(n)]
        for s, n in doc_counts.items()
    }
    allocation = run_allocation(spark, sizes_by_source, config)
    for _, group in allocation.groupby("source"):
        target = group.target.iloc[0]
        full_copies = group.target.iloc[0] // group.source_size.iloc[0]
        assert set(group.copies) <= {full_copies, full_copies + 1}
        assert (group.copies - full_copies).sum() == round(group.inclusion.sum())
        assert ((full_copies + group.inclusion) * group.words).sum() == pytest.approx(
            target, rel=1e-5
        )
        assert (group.copies * group.words).sum() == pytest.approx(target, rel=0.01)
    assert allocation.copies[allocation.source == "unlisted"].sum() == 0
    assert run_allocation(spark, sizes_by_source, config, partitions=11).equals(
        allocation
    )


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    preference = F.when(F.col("doc_id") % 2 == 0, 1.0)
    config = MixConfig([1], total=0.4, draws=1)
    allocation = run_allocation(
        spark, {"a": [10] * 8000}, config, preference=preference
    )
    sampling_rates = allocation.groupby(allocation.inclusion.round(6)).copies.mean()
    assert list(sampling_rates.index) == [0.2, 0.6]
    assert list(sampling_rates) == pytest.approx([0.2, 0.6], abs=0.02)


def test_handles_edge_case_rows_and_colliding_columns(spark):
    rows = [
        (1, "void", None),
        (2, "void", ""),
        (None, None, "a b"),
        (3, "long", generate_text(1, 50_000)),
    ]
    rows += [(4, "twice", "a b c")] * 2
    docs_df = corpus.with_colliding_columns(
        create_df(spark, SOURCE_TEXT_SCHEMA, rows), "size", "COPIES"
    )
    config = MixConfig([1], total=5)
    allocation_df = allocate_copies(docs_df, config)
    corpus.assert_colliding_columns_preserved(allocation_df)
    expected = [
        (None, 2, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 50_000, 2),
        (4, 3, 2),
        (4, 3, 2),
    ]
    assert (
        collect_sorted_rows(allocation_df.select("doc_id", "size", "copies"))
        == expected
    )
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert corpus.collect_by_id(mixed_df, "size") == ["extra"] * 8


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        allocate_copies(
            create_df(spark, SOURCE_TEXT_SCHEMA, []), MixConfig({None: 1})
        ).collect()
        == []
    )
    for invalid_kwargs in (
        {"weights": []},
        {"weights": [-1]},
        {"weights": [1], "draws": 0},
    ):
        with pytest.raises(ValueError):
            MixConfig(**invalid_kwargs)


def test_source_mix_upsamples_corpus_to_150_percent(spark, medium_dir):
    allocation = queries.source_mix(spark, medium_dir).toPandas()
    source_totals = allocation.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"}
    )
    assert source_totals.target.sum() == pytest.approx(
        1.5 * source_totals["size"].sum()
    )
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.05
    )
    assert (allocation.taken <= 2 * allocation["size"]).all()
