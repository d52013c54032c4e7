"""Tests for quality rule thresholds and the text statistics they are applied to."""

import random
from collections import Counter

import pytest

from fareweather.llm import queries
from fareweather.llm.columns import WORD_PATTERN
from fareweather.llm.quality import COUNT_COLUMNS, QualityRule, apply_quality_rules
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_texts_df,
    generate_text,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "é#\n", "\n", " \t", "a\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=n % 40)) for n in range(300)
    ]
    texts += [
        "w " * 5,
        "w " * 6,
        "w " * 100_000,
        generate_text(1, 100_000),
        (generate_text(2, 9_000) + "\n") * 3,
    ]
    docs_df = create_texts_df(spark, texts)
    result_df = apply_quality_rules(docs_df.union(docs_df)).select(
        "doc_id", *COUNT_COLUMNS[:5]
    )
    assert_rows(
        result_df,
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)] * 2,
    )


def test_each_default_rule_flags_low_quality_text(spark):
    cases = {
        generate_text(1): [],
        None: ["n_words", "mean_word_length"],
        generate_text(2, 9): ["n_words"],
        f"{generate_text(3, 30)} {generate_text(3, 30)}": ["repeated_word_share"],
        generate_text(4).replace(" ", "### "): ["symbols_per_word", "stop_word_share"],
        "\n".join(f"- {generate_text(n, 9)}" for n in range(9)): ["bullet_line_share"],
        "\n".join(f"{generate_text(n, 9)}..." for n in range(9)): [
            "ellipsis_line_share"
        ],
        "\nmore\n".join(generate_text(n, 9) for n in range(9)): [
            "duplicate_line_share"
        ],
    }
    result_df = apply_quality_rules(create_texts_df(spark, list(cases)))
    assert collect_by_id(result_df, "failed_rules") == list(cases.values())
    assert collect_by_id(result_df, "kept") == [
        not failed_rules for failed_rules in cases.values()
    ]


def test_thresholds_are_inclusive_and_short_texts_can_be_exempt(spark):
    rules = [QualityRule("symbols_per_word", at_most=0.2, from_words=3)]
    docs_df = create_texts_df(spark, ["a b c d #", "a b c #", "# #"])
    assert collect_by_id(apply_quality_rules(docs_df, rules), "kept") == [
        True,
        False,
        True,
    ]
    assert all(collect_by_id(apply_quality_rules(docs_df, []), "kept"))
    with pytest.raises(ValueError, match="unknown measure"):
        apply_quality_rules(docs_df, [QualityRule("charm")])


def test_handles_colliding_columns_and_empty_input(spark):
    docs_df = corpus.with_colliding_columns(
        create_texts_df(spark, [generate_text(1)]), "KEPT", "n_words", "words"
    )
    corpus.assert_colliding_columns_preserved(
        apply_quality_rules(docs_df).where("kept AND n_words = 60")
    )
    assert apply_quality_rules(create_texts_df(spark, [])).collect() == []


def test_report_is_projection_only_and_matches_sql_and_labels(spark, medium_dir):
    report_df = queries.document_quality(spark, medium_dir)
    plan = get_physical_plan(report_df, "simple")
    assert not any(node in plan for node in ("Exchange", "Generate", "Python", "Arrow"))
    assert (
        plan.count(f"{WORD_PATTERN}, 0)") == 1
    ), "each text must be split into words only once"
    assert_matches_sql(
        report_df.drop("kept", "failed_rules"), medium_dir, "document_quality_counts"
    )
    result = report_df.join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert result.kept[(result.quality == 1) & ~result.base_failed].mean() > 0.99
    assert result.kept[result.quality == 0].mean() < 0.05
