"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate grouping."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fareweather.llm import queries
from fareweather.llm.gray_index import GrayIndex, gray_rank
from fareweather.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.compare import assert_rows, create_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_id,
    create_texts_df,
    generate_text,
    split_words,
)


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_adjacency(fingerprints, radius=3):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def reference_leaders(fingerprints):
    adjacency = reference_adjacency(fingerprints)
    leaders = np.arange(len(fingerprints))
    while (
        (next_leaders := np.where(adjacency, leaders, len(leaders)).min(axis=1))
        < leaders
    ).any():
        leaders = next_leaders
    return leaders


def generate_clustered_fingerprints(count, seed):
    """Generate clusters and chains with many pairs just inside and outside Hamming distance 3."""
    rng = random.Random(seed)
    fingerprints = [0, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 4, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_index_finds_same_cell_pairs_within_radius_exactly_once(radius):
    fingerprints = generate_clustered_fingerprints(3000, seed=1)
    index = GrayIndex(fingerprints, (fingerprints % 3).astype(int))
    pairs = [pair for batch in index.links(radius) for pair in zip(*batch)]
    cell_ids = index.fingerprints % 3
    expected = np.tril(
        reference_adjacency(index.fingerprints, radius)
        & (cell_ids[:, None] == cell_ids),
        -1,
    )
    assert sorted(pairs) == [*zip(*np.nonzero(expected))]


@pytest.mark.parametrize("cell_size", [40, 32_768])
def test_splitting_oversized_cells_preserves_components(spark, setting, cell_size):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    values = np.sort(generate_clustered_fingerprints(1500, seed=2).view(np.int64))
    leaders = reference_leaders(values.view(np.uint64))
    is_linked = np.bincount(leaders)[leaders] > 1
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in values.tolist()]
    )
    components_df = fingerprint_components(
        fingerprints_df, SimHash(cell_size=cell_size)
    )
    assert_rows(
        components_df,
        [*zip(values[is_linked].tolist(), values[leaders[is_linked]].tolist())],
    )


def test_edge_case_and_long_texts_match_reference_fingerprints_and_groups(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\t\nb c d",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        "x y " * 500,
    ]
    expected = [plain_fingerprint(text) for text in texts]
    groups_df = near_duplicate_groups(
        corpus.with_colliding_columns(create_texts_df(spark, texts), "fingerprint")
    )
    assert [
        value % 2**64 for value in collect_by_id(groups_df, "fingerprint")
    ] == expected
    assert collect_by_id(groups_df, "component_id") == list(reference_leaders(expected))


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 5000)
    expected = [
        (1, long_text),
        (2, generate_text(2)),
        (2, generate_text(3)),
        (None, generate_text(4)),
        (5, None),
    ]
    duplicates = [
        (7, f"{long_text} more"),
        (None, long_text),
        (2, generate_text(2)),
        (None, generate_text(4)),
        (6, " "),
    ]
    docs_df = corpus.with_colliding_columns(
        create_df(
            spark, TEXT_SCHEMA, duplicates + expected + [(9, generate_text(3))] * 300
        ),
        "stays",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).collect() == []


def test_corpus_groups_match_reference(spark, medium_dir):
    docs = (
        queries.read_corpus_table(spark, medium_dir, "documents")
        .toArrow()
        .sort_by("doc_id")
    )
    ids = docs["doc_id"].to_numpy()
    fingerprints = [*map(plain_fingerprint, docs["text"].to_pylist())]
    expected = zip(
        ids.tolist(),
        map("{:016x}".format, fingerprints),
        ids[reference_leaders(fingerprints)].tolist(),
    )
    assert_rows(queries.near_duplicate_documents(spark, medium_dir), list(expected))
