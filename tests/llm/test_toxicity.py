"""Tests for the toxicity classifier chain. All insults and threats are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareweather.llm import queries, toxicity
from fareweather.llm.logistic import SparseMatrix
from fareweather.llm.term_screen import telling_terms
from fareweather.llm.toxicity import (
    ChainTrainingConfig,
    drop_toxic,
    fit_links,
    score_toxicity,
    train_chain,
)
from tests.compare import create_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_texts_df,
    generate_text,
)

CATEGORIES = ("insult", "threat", "toxic")
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
INSULT = " Grubsnort, you flibwit! "
THREAT = " skarvelled “krunthax” "


@pytest.fixture(scope="module")
def labelled(spark):
    flags = [(int(n % 5 == 0), int(n % 7 == 0)) for n in range(300)]
    texts = [
        generate_text(n) + INSULT * is_insult + THREAT * is_threat
        for n, (is_insult, is_threat) in enumerate(flags)
    ]
    labels = [(n, *pair, max(pair)) for n, pair in enumerate(flags)]
    labels += [
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        (300, 0, None, 0),
        (301, None, None, None),
    ]
    labels += labels[:1]
    return create_texts_df(spark, [*texts, None, "", texts[0]]), create_df(
        spark, LABEL_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def chain(labelled):
    docs_df, labels_df = labelled
    return train_chain(
        corpus.with_colliding_columns(docs_df, "toxic", "label0"), labels_df, CATEGORIES
    )


def test_predicts_each_category_for_unseen_texts(spark, chain):
    unseen_forms = " grubsnorts flibwits"
    texts = [
        generate_text(900),
        generate_text(901) + INSULT,
        THREAT + generate_text(902),
        generate_text(903) + unseen_forms,
    ]
    scored_df = score_toxicity(create_texts_df(spark, texts), chain)
    assert [p > 0.5 for p in collect_by_id(scored_df, "p_insult")] == [
        False,
        True,
        False,
        True,
    ]
    assert [p > 0.5 for p in collect_by_id(scored_df, "p_threat")] == [
        False,
        False,
        True,
        False,
    ]
    assert collect_by_id(scored_df, "toxic") == [False, True, True, True]


def test_handles_edge_case_long_and_duplicate_texts(spark, chain):
    long_text = generate_text(904, 60_000)
    docs_df = create_texts_df(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text + INSULT * 60]
    )
    scored_df = score_toxicity(docs_df.union(docs_df), chain)
    assert (
        collect_by_id(scored_df, "toxic")
        == [False] * 2 * (len(EDGE_CASE_TEXTS) + 1) + [True] * 2
    )
    assert len(set(collect_by_id(scored_df, "p_toxic")[:4])) == 1
    assert drop_toxic(docs_df, chain).count() == len(EDGE_CASE_TEXTS) + 1


def test_handles_colliding_columns(spark, chain):
    docs_df = corpus.with_colliding_columns(
        create_texts_df(spark, [generate_text(905), INSULT]), "toxic", "P_TOXIC"
    )
    corpus.assert_colliding_columns_preserved(score_toxicity(docs_df, chain))
    filtered_df = drop_toxic(docs_df, chain)
    assert filtered_df.columns == docs_df.columns and collect_by_id(
        filtered_df, "toxic"
    ) == ["extra"]


def test_empty_labels_flag_nothing_and_empty_input_returns_no_rows(spark, labelled):
    docs_df, labels_df = labelled
    untrained_chain = train_chain(docs_df, labels_df.limit(0), CATEGORIES)
    assert not any(collect_by_id(score_toxicity(docs_df, untrained_chain), "toxic"))
    assert score_toxicity(create_texts_df(spark, []), untrained_chain).collect() == []


def test_training_does_not_depend_on_partitioning(labelled, chain):
    retrained_chain = train_chain(*(df.repartition(7) for df in labelled), CATEGORIES)
    assert np.array_equal(retrained_chain.vocabulary, chain.vocabulary)
    assert np.array_equal(retrained_chain.links[-1].weights, chain.links[-1].weights)


def test_training_sample_respects_max_examples_and_max_cells(labelled, monkeypatch):
    sample_sizes = []

    def record_sample_size(examples_df, *args):
        sample_sizes.append(
            examples_df.agg(F.count("*"), F.sum(F.size("terms"))).first()
        )
        return telling_terms(examples_df, *args)

    monkeypatch.setattr(toxicity, "telling_terms", record_sample_size)
    train_chain(*labelled, CATEGORIES, ChainTrainingConfig(max_examples=50))
    train_chain(*labelled, CATEGORIES, ChainTrainingConfig(max_cells=5_000))
    (example_count, _), (_, cell_count) = sample_sizes
    assert 45 < example_count <= 50 and 4_500 < cell_count <= 5_000


def test_weight_on_previous_link_reflects_out_of_fold_accuracy():
    rng = np.random.default_rng(0)
    row_indices = np.arange(400)
    target = (rng.random(400) < 0.5).astype(float)
    folds = row_indices % 4

    def fit_link_weight(column_indices):
        features = SparseMatrix(row_indices, column_indices, np.ones(400), 400, 400)
        scales = np.ones((2, 5, 400))
        return fit_links(features, [target, target], folds, scales, 0.3)[
            1
        ].dense_weights[0]

    # With a unique feature per row, the first link overfits: perfect in sample, useless out of fold.
    assert fit_link_weight(row_indices) < 0.3
    assert fit_link_weight(target.astype(int) * 50 + rng.integers(50, size=400)) > 3


def test_held_out_accuracy_on_labelled_corpus(spark, large_dir):
    docs_df = queries.read_corpus_table(spark, large_dir, "documents")
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    labels_df = labels_df.withColumn("junk", 1 - F.col("quality"))
    is_held_out = F.col("doc_id") % 5 == 0
    trained_chain = train_chain(
        docs_df, labels_df.where(~is_held_out), ("junk", "toxic")
    )
    test_df = docs_df.join(
        labels_df.where(is_held_out).withColumnRenamed("toxic", "truth"), "doc_id"
    )
    predictions = (
        score_toxicity(test_df, trained_chain).select("toxic", "truth").toPandas()
    )
    assert predictions.toxic[predictions.truth == 1].mean() > 0.9
    assert predictions.toxic[predictions.truth == 0].mean() < 0.005
