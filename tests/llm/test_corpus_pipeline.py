"""End-to-end tests for the five-stage corpus pipeline. The toxic terms are made-up words."""

from collections import Counter
from itertools import cycle
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareweather.sources.scratch import materialize
from tests.compare import create_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
BANNER = "Sign up for our letter and never miss a story"
TOXIC = set(range(5, 200, 8))
ORIGINAL = 300
NEAR_COPY = 301


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        n: f"{BANNER}\n{generate_text(n)}" + " grubsnort flibwit" * (n in TOXIC)
        for n in range(200)
    }
    texts |= {
        ORIGINAL: generate_text(300, 3000),
        NEAR_COPY: "Well, " + generate_text(300, 3000),
        None: generate_text(302),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    sources = cycle(["news", "forum", None])
    rows = [
        (n, text, None, next(sources), len(text or "")) for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in TOXIC)) for n in range(120)]
    path = tmp_path_factory.mktemp("corpus")
    create_df(spark, DOCUMENT_SCHEMA, rows + rows[1:3]).write.parquet(
        str(path / "documents.parquet")
    )
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, folder, stored_tables):
    docs_df = corpus.with_colliding_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), "toxic", "copies"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        tables_before = stored_tables()
        result_df = stage(spark, docs_df, folder)
        assert len(stored_tables() - tables_before) <= 1
        docs_df = materialize(result_df)
        stage_outputs.append(docs_df.toArrow().to_pylist())
    non_toxic, line_deduped, near_deduped, mixed, tokenized = stage_outputs

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    def count_words(rows):
        return sum(len(split_words(row["text"])) for row in rows)

    assert set(range(200)) - count_ids(non_toxic).keys() == TOXIC
    assert count_ids(line_deduped) == count_ids(non_toxic)
    assert [row["doc_id"] for row in line_deduped if BANNER in (row["text"] or "")] == [
        0
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in line_deduped if row["text"]
    )
    assert count_ids(line_deduped) - count_ids(near_deduped) == Counter(
        [1, 2, NEAR_COPY, 401, 402, 403]
    )
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.05
    )
    assert max(count_ids(mixed).values()) == 2
    assert count_ids(tokenized) == count_ids(mixed)
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in tokenized
    )


def test_near_dedup_removes_duplicate_with_short_lines(spark, folder):
    original = f"Dear all,\n{generate_text(1)}\nSee you soon\n{generate_text(2)}"
    rows = [
        (n, text, None, None, len(text))
        for n, text in enumerate(["", original, original])
    ]
    docs_df = corpus_pipeline.remove_recurring_lines(
        spark, create_df(spark, DOCUMENT_SCHEMA, rows), folder
    )
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, folder)
    assert corpus.collect_by_id(deduped_df, "text") == ["", original]


def test_empty_corpus_returns_no_rows_and_retains_only_final_table(
    spark, tmp_path, stored_tables
):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        create_df(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    tables_before = stored_tables()
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(stored_tables() - tables_before) == 1


def test_retains_only_input_and_final_output(spark, folder, monkeypatch):
    input_files = []

    def passthrough_stage(spark, docs_df, sf_dir):
        input_files.append(Path.from_uri(docs_df.inputFiles()[0]))
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough_stage) for name in "abc"]
    )
    assert not corpus_pipeline.run(spark, folder).isEmpty()
    assert [file.exists() for file in input_files] == [True, False, False]


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = Counter()

    def filter_low_ids(spark, docs_df, sf_dir):
        calls["low"] += 1
        return docs_df.filter("doc_id < 10")

    def filter_odd_ids(spark, docs_df, sf_dir):
        calls["odd"] += 1
        fail_on_first_attempt = F.assert_true(
            (F.col("doc_id") != 7) | F.lit(calls["odd"] > 1), "stopped"
        )
        return docs_df.filter("doc_id % 2 = 1").filter(fail_on_first_attempt.isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("low", filter_low_ids), ("odd", filter_odd_ids)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, folder, str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run_resumably(spark, folder, str(tmp_path))
        assert corpus.collect_by_id(result_df, "doc_id") == [1, 1, 3, 5, 7, 9]
    assert calls == {"low": 1, "odd": 2}
