"""Tests for BPE pre-tokenisation, merging and decoding against a reference regex and tiktoken."""

import random
from base64 import b64decode
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fareweather.llm import arrays, queries
from fareweather.llm.bpe import Codec, Vocabulary, decode_tokens, encode_texts
from fareweather.llm.piece_cache import PieceCache
from fareweather.llm.pretokenize import find_piece_starts
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_texts_df,
    generate_text,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "  \n\t\u00a0\x1c''strevmldS1½é日😀."


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.RANK_FILE)


@pytest.fixture(scope="module")
def ranks(vocabulary):
    entries = map(bytes.split, vocabulary.content.splitlines())
    return {b64decode(token): int(rank) for token, rank in entries}


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding(
        "other", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=1, max_size=6))
def test_pretokenizer_matches_reference_regex(texts):
    content, offsets = arrays.pack_texts(pa.array(texts))
    pieces = arrays.unpacked(
        content, np.append(find_piece_starts(content, offsets), len(content))
    )
    expected = [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert pieces.to_pylist() == expected


@pytest.mark.parametrize("cached_pieces", [1, 50, 100_000])
def test_encoding_matches_tiktoken_across_scripts_and_cache_sizes(
    ranks, other, cached_pieces
):
    rng = random.Random(4)
    codec = Codec(ranks, cached_pieces)
    unicode_chars = [
        chr(code) for code in range(0x32000) if not 0xD800 <= code < 0xE000
    ]
    for alphabet in (EDGE_CASE_CHARS, unicode_chars, "ab", "ehrt ", "=-"):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(70))) for _ in range(1500)
        ]
        cold, warm = (codec.encode(pa.array(texts))[0].to_pylist() for _ in range(2))
        assert cold == warm == [other.encode_ordinary(text) for text in texts]


def test_cache_merges_only_uncached_or_oversized_pieces():
    cacheable = {b"a": 1, b"a\x00": 2, b"\x00": 3, b"b" * 23: 10}
    oversized = {b"b" * 24: 4, b"b" * 25: 5, b"b" * 23 + b"\x17": 6, b"many ids": 11}
    ids = {
        piece: np.arange(n, dtype=np.int32).tobytes()
        for piece, n in (cacheable | oversized).items()
    }
    merge_calls = []

    def merge(pieces):
        merge_calls.append(pieces.to_pylist())
        return pa.array([ids[piece] for piece in merge_calls[-1]], pa.large_binary())

    cache = PieceCache(merge, 100_000)
    for _ in range(2):
        assert cache.ids_of(pa.array([*ids], pa.large_binary())).to_pylist() == [
            *ids.values()
        ]
    assert merge_calls == [[*ids], [*oversized]]


def test_edge_case_texts_round_trip_with_colliding_columns(spark, vocabulary, other):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 50_000),
        "ab" * 20_000,
        " " * 9_000,
        "one",
    ]
    docs_df = corpus.with_colliding_columns(
        create_texts_df(spark, texts), "TOKEN_IDS", "decoded"
    )
    decoded_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    corpus.assert_colliding_columns_preserved(decoded_df)
    for text, row in zip(
        texts, decoded_df.toArrow().sort_by("doc_id").to_pylist(), strict=True
    ):
        assert row["token_ids"] == other.encode_ordinary(text or "")
        lengths = map(len, other.decode_tokens_bytes(row["token_ids"]))
        assert row["token_offsets"] == [0, *accumulate(lengths)][:-1]
        assert row["decoded"] == (text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, vocabulary, other):
    token_id_lists = [
        [],
        None,
        [1, None],
        [-1],
        [10**6],
        other.encode_ordinary("fine"),
        [],
    ]
    tokens_df = create_texts_df(
        spark, token_id_lists, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert collect_by_id(decode_tokens(tokens_df, vocabulary), "decoded") == [
        b"",
        *[None] * 4,
        b"fine",
        b"",
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert encode_texts(create_texts_df(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="256 single bytes"):
        Codec({b"a": 0})


def test_document_token_digests_match_tiktoken(spark, small_dir, other):
    def reference_digests(text):
        ids = other.encode_ordinary(text)
        joined_ids = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    expected = [(doc_id, *reference_digests(text)) for doc_id, text in docs]
    assert_rows(queries.document_token_digests(spark, small_dir), expected)
