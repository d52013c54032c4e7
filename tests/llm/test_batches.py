"""Tests for the helpers that apply vectorised functions to a column in Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fareweather.llm import arrays, queries
from fareweather.llm.batches import with_batch_columns
from fareweather.llm.columns import sanitize_text


def test_limits_slice_size_and_preserves_other_columns(spark):
    def get_slice_size(texts):
        return [pa.array([texts.nbytes] * len(texts))]

    df = spark.range(40, numPartitions=1).select(
        F.repeat(F.lit("x"), 200_000).alias("text"),
        "id",
        "id",
        F.array(F.lit(1)).alias("a.b"),
    )
    result = with_batch_columns(
        df, F.col("text"), get_slice_size, "TEXT long"
    ).toArrow()
    assert result.column_names == ["id", "id", "a.b", "TEXT"]
    assert len(result) == 40 and max(result["TEXT"].to_pylist()) <= 1024**2


def test_prepare_session_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    queries.prepare_session(spark)
    df = spark.range(300, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    assert (
        df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        < 5 * 1024**2
    )


def test_malformed_utf8_is_replaced(spark):
    # The malformed bytes are synthetic test data.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert malformed_df.select(sanitize_text("text")).first()[0] == "a\ufffdb"


def test_span_hashes_match_iff_spans_are_equal():
    tokens = [
        "a",
        "a\x00",
        "ab",
        "a",
        "abcdefgh",
        "abcdefghi",
        "x" * 99,
        "x" * 98 + "y",
        "x" * 99,
    ]
    tokens += ["aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa"]
    content, _ = arrays.pack_texts(pa.array(["skipped", *tokens])[1:], b" ")
    starts, ends = arrays.runs(arrays.non_whitespace_mask(content))
    hashes = arrays.hash_spans(content, starts, ends - starts)
    assert np.array_equal(
        hashes[:, None] == hashes, [[a == b for b in tokens] for a in tokens]
    )
