"""Tests comparing exact top-k search over approximation files with brute-force scoring."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fareweather.llm import queries, top_k
from fareweather.llm.approximation_file import ApproximationFile
from fareweather.llm.top_k import SearchConfig, top_k_by_inner_product
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan, create_df
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(query_rows, candidate_rows, k):
    def quantize_valid_vectors(rows):
        return {
            (vec_id, tuple(math.floor(1024 * x) for x in vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        }

    def score(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), 2**63 - 1), -(2**63))

    results = []
    candidates = quantize_valid_vectors(candidate_rows)
    for query_id, query in quantize_valid_vectors(query_rows):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def search(spark, query_rows, candidate_rows, config):
    input_dfs = (
        corpus.with_colliding_columns(create_df(spark, VECTOR_SCHEMA, rows), "id")
        for rows in (query_rows, candidate_rows)
    )
    return top_k_by_inner_product(*input_dfs, config)


def test_bounds_contain_exact_scores_and_prune_most_reads():
    vectors = np.floor(np.random.default_rng(0).normal(size=(5000, 32)) * 128)
    index = ApproximationFile(np.arange(5000), vectors, bits=6)
    scores = vectors[:20] @ vectors.T
    for exact, (lower, upper) in zip(scores, index.bounds(vectors[:20])):
        assert (lower <= exact).all() and (exact <= upper).all()
    for query_id, result in enumerate(index.search(np.arange(20), vectors[:20], k=10)):
        assert (
            list(result.scores)
            == sorted(np.delete(scores[query_id], query_id))[:-11:-1]
        )
        assert result.reads < 100


@pytest.mark.parametrize(("bits", "most_tasks"), [(1, 100), (6, 100), (6, 2)])
def test_multi_tile_search_handles_ties_and_heavily_duplicated_vector(
    spark, monkeypatch, bits, most_tasks
):
    monkeypatch.setattr(top_k, "_MOST_TASKS", most_tasks)
    rng = np.random.default_rng(1)
    rows = [
        (n, (rng.integers(-3, 4, 5) / 7).tolist() if n % 3 else [0.5] * 5)
        for n in range(900)
    ]
    config = SearchConfig(k=7, bits=bits, vectors_per_block=150, queries_per_block=30)
    assert_rows(
        search(spark, rows[::10], rows, config), reference_top_k(rows[::10], rows, 7)
    )


def test_handles_edge_case_large_and_duplicate_vectors(spark):
    rows = [
        (0, [1.0, -1e-9]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [math.inf]),
    ]
    rows += [
        (None, [1.0]),
        (5, []),
        (6, [0.0, -0.0]),
        (-7, [2.0] * 3000),
        (8, [1e30, 1.0]),
    ]
    rows += [
        (9, [-1e30]),
        (10, [3e5 + 0.123, 1.0]),
        (11, [3e5 + 0.321, 7.0]),
        (0, [1.0, -1e-9]),
    ]
    assert_rows(
        search(spark, rows, rows, SearchConfig()), reference_top_k(rows, rows, 10)
    )


def test_block_is_not_padded_to_longest_vector():
    vectors = [[0.5] * 20_000, *([n / 2048] * 4 for n in range(1, 2000))]
    block = pa.table({"id": range(2000), "vector": vectors})
    tracemalloc.start()
    try:
        result = top_k._search_tile(block[:1], block, SearchConfig(k=1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result.to_pylist() == [{"query_id": 0, "id": 1998, "score": 4 * 512 * 999}]
    assert peak_bytes < 20 * 1024**2


def test_no_candidates_returns_no_rows(spark):
    single_row = [(0, [])]
    assert search(spark, single_row, single_row, SearchConfig()).collect() == []
    assert search(spark, [], [], SearchConfig()).collect() == []


def test_nearest_embeddings_matches_sql_without_broadcast(spark, medium_dir):
    nearest_df = queries.nearest_embeddings(spark, medium_dir)
    assert "Broadcast" not in get_physical_plan(
        nearest_df
    ) and "Cartesian" not in get_physical_plan(nearest_df)
    assert_matches_sql(nearest_df, medium_dir, "nearest_embeddings")
