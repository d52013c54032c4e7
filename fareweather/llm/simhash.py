"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated and then bucketed into cells. If the bits are split into
``max_distance + 1`` bands, any two fingerprints within that Hamming distance match on at least one
band. Oversized cells are split recursively in the same way, without losing any matching pair. Each
task searches its cells with a ``GrayIndex`` and emits at most one edge per fingerprint and cell.
Spark then computes the connected components of those edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fareweather.llm import arrays
from fareweather.llm.batches import ship_package, with_batch_columns
from fareweather.llm.columns import sanitize_text, left_join_lookup
from fareweather.llm.gray_index import GrayIndex
from fareweather.operators.columns import union_all
from fareweather.operators.graph.components import connected_components
from fareweather.operators.joins import materialize_lookup
from fareweather.sources.scratch import materialize, noted_tables, release

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_CELL_COLUMNS = ("mask", "pattern")


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash near-duplicate detection.

    ``shingle_words`` is the number of words per shingle, and ``max_distance`` is the maximum
    Hamming distance between matching fingerprints. ``cell_size`` caps the number of fingerprints
    per index tree. It affects memory use but not results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_size: int = 32_768

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles need a word, and the distance cannot be negative"
            )
        if self.cell_size < 2**self.max_distance:
            raise ValueError("cells cannot be split below 2**max_distance fingerprints")


def near_duplicate_groups(
    docs: DataFrame,
    method: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's smallest key).

    A fingerprint bit is 1 if it is set in more than half of the XXH64 hashes of the text's
    shingles; ties give 0. Shingles are ASCII-lowercased and repeats are counted. Text with too few
    words forms a single shingle. Null or blank text has fingerprint 0 and is matched as usual.

    Duplicate rows are preserved. Null keys sort last, so ``component_id`` is null only if every key
    in the group is null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, method, key, text)
    return _with_representative(
        fingerprints, _find_representatives(fingerprints, method)
    ).select(
        F.col("key").alias(key), "fingerprint", F.col("first.key").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest key is kept, with ties broken by the smallest text hash. Any remaining
    ties are broken arbitrarily.
    """
    with noted_tables() as scratch_tables:
        fingerprints = _compute_fingerprints(docs, method, key, text)
        representatives = _find_representatives(fingerprints, method)
    row_counts = fingerprints.groupBy(*fingerprints.columns).count()
    is_representative = F.col("first") == _representative_sort_key()
    duplicates = materialize_lookup(
        _with_representative(row_counts, representatives)
        .filter(~is_representative | (F.col("count") > 1))
        .select("key", "digest", is_representative.alias("stays"))
    )
    release(*scratch_tables)
    joined, lookup_col = left_join_lookup(
        docs, duplicates, {"key": F.col(key), "digest": F.xxhash64(text)}
    )
    deduplicated = joined.filter(F.isnull(lookup_col))
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(F.col(lookup_col)["stays"]).dropDuplicates([lookup_col])
        )
    return deduplicated.drop(lookup_col)


def fingerprint_components(
    fingerprints: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has a near-duplicate to its connected ``component``.

    A component is identified by its smallest fingerprint.
    """
    ship_package(fingerprints.sparkSession)
    cells = (
        _cells(fingerprints, method)
        .repartition(*_CELL_COLUMNS)
        .sortWithinPartitions(*_CELL_COLUMNS)
    )
    edges = cells.mapInArrow(
        partial(_find_spanning_edges, method.max_distance), "src long, dst long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _compute_fingerprints(
    docs: DataFrame, method: SimHash, key: str, text: str
) -> DataFrame:
    id_columns = [F.col(key).alias("key"), F.xxhash64(text).alias("digest")]
    hash_batch = partial(_simhash_batch, method.shingle_words)
    return materialize(
        with_batch_columns(
            docs, sanitize_text(text), hash_batch, "fingerprint long", keep=id_columns
        )
    )


def _representative_sort_key() -> Column:
    return F.struct(F.isnull("key").alias("unnamed"), "key", "digest")


def _find_representatives(fingerprints: DataFrame, method: SimHash) -> DataFrame:
    """Map each fingerprint with exact or near duplicates to its group representative, ``first``."""
    with noted_tables() as scratch_tables:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min(_representative_sort_key()).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        grouped = materialize(
            distinct.join(
                fingerprint_components(distinct, method), "fingerprint", "left"
            )
            .filter(F.isnotnull("component") | (F.col("copies") > 1))
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        representatives = materialize_lookup(
            grouped.groupBy("component").agg(F.min("first").alias("first"))
        )
    members = grouped.select("fingerprint", "component")
    lookup = materialize_lookup(
        members.join(representatives, "component").drop("component")
    )
    release(*scratch_tables)
    return lookup


def _with_representative(
    fingerprints: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Add each row's group representative as ``first``; unique rows represent themselves."""
    joined = fingerprints.join(representatives, "fingerprint", "left")
    return joined.withColumn("first", F.coalesce("first", _representative_sort_key()))


def _cells(fingerprints: DataFrame, method: SimHash) -> DataFrame:
    """Assign fingerprints to bounded-size cells so any pair within ``max_distance`` shares one."""

    def split_into_cells(df: DataFrame) -> DataFrame:
        bands = df.select("fingerprint", "mask", F.explode("parts").alias("part"))
        mask = F.col("mask").bitwiseOR(F.col("part"))
        pattern = mask.bitwiseAND(F.col("fingerprint"))
        return bands.select(mask.alias("mask"), pattern.alias("pattern"), "fingerprint")

    n_bands = method.max_distance + 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    band_masks_col = F.lit(np.array(band_masks, np.uint64).view(np.int64))
    assigned = split_into_cells(
        fingerprints.withColumns({"mask": F.lit(0), "parts": band_masks_col})
    )
    completed = []
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    while True:
        oversized = materialize_lookup(
            assigned.groupBy(*_CELL_COLUMNS)
            .agg(F.count("*").alias("n"), varying_bits.alias("varying"))
            .filter(F.col("n") > method.cell_size)
            .select(
                *_CELL_COLUMNS,
                _split_bits_round_robin(F.col("varying"), n_bands).alias("parts"),
            )
        )
        if oversized.isEmpty():
            return union_all([*completed, assigned])
        completed.append(assigned.join(oversized, [*_CELL_COLUMNS], "left_anti"))
        assigned = materialize(
            split_into_cells(assigned.join(oversized, [*_CELL_COLUMNS])).distinct()
        )


def _split_bits_round_robin(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits round-robin across ``n_bands`` masks."""
    bit_masks = F.lit((np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64))
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_band_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.array(*map(build_band_mask, range(n_bands)))


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints, cell_ids in _iter_complete_cells(batches):
        index = GrayIndex(fingerprints.view(np.uint64), cell_ids)
        edges = np.stack((index.fingerprints, index.leaders(radius))).view(np.int64)
        yield pa.record_batch([*edges[:, edges[0] != edges[1]]], names=["src", "dst"])


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and cell IDs in chunks of whole cells. Input must be sorted by cell."""
    pending = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            (
                pending,
                [batch[name].to_numpy() for name in (*_CELL_COLUMNS, "fingerprint")],
            )
        )
        cell_ids = arrays.offsets_of((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        if last_cell_start:
            yield rows[2, :last_cell_start], cell_ids[:last_cell_start]
        pending = rows[:, last_cell_start:]
    if pending.size:
        yield pending[2], np.zeros(pending.shape[1], int)


def _simhash_batch(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    rows, hashes = _hash_shingles(shingle_words, texts)
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return [pa.array(np.packbits(majority, bitorder="little").view("<i8"))]


def _hash_shingles(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's row index and hash, after collapsing whitespace to single spaces."""
    content, offsets = arrays.pack_texts(pc.ascii_lower(texts), b" ")
    keep_mask = arrays.non_whitespace_mask(content)
    buffer = content.copy()
    starts, ends = arrays.runs(keep_mask)
    keep_mask[ends], buffer[ends] = True, ord(" ")
    normalized = buffer[keep_mask].tobytes()
    word_offsets = arrays.offsets_of(ends - starts + 1)

    first_word = np.searchsorted(starts, offsets)
    n_words = np.diff(first_word)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    shingle_starts = arrays.concat_ranges(first_word[:-1], n_shingles)
    spans = zip(
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_starts + np.repeat(width, n_shingles)] - 1).tolist(),
    )
    hashes = map(
        xxh64_intdigest, (normalized[start:end] for start, end in spans), repeat(_SEED)
    )
    return np.repeat(np.arange(len(texts)), n_shingles), np.fromiter(
        hashes, "<u8", len(shingle_starts)
    )
