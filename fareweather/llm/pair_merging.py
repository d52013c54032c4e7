"""BPE merging: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fareweather.llm import arrays

_NO_PAIR = np.iinfo(np.int32).max
_NO_TOKEN = -1
# Maximum piece length in bytes per bucket. Each bucket gets its own matrix to reduce padding.
_WIDTHS = (12, 20, 48)


class BpeMerger:
    """Applies BPE merges to pieces using a rank table. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        self._ranks = ranks
        self._tokens = pa.array([*ranks], pa.large_binary())
        self._token_ids = _ids_to_bytes(
            np.array([*ranks.values()]), np.arange(len(ranks) + 1)
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(rank_by_pair), np.int64)
        self._pair_ranks = np.array([*rank_by_pair.values(), _NO_PAIR], np.int32)
        self._byte_pair_ranks = self._rank_of(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Encode each non-empty piece as 32-bit token ids, packed as bytes.

        A piece in the vocabulary is encoded as that token, even if merges would not produce it.
        """
        vocab_indices = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.searchsorted(_WIDTHS, np.diff(arrays.pack_texts(pieces)[1]))
        matched_rows = np.flatnonzero(vocab_indices >= 0)
        *short_batches, long_rows = (
            np.flatnonzero((vocab_indices < 0) & (buckets == n))
            for n in range(len(_WIDTHS) + 1)
        )
        encoded = [
            self._token_ids.take(vocab_indices[matched_rows]),
            *(self._merge_short(pieces.take(batch)) for batch in short_batches),
            pa.array(
                map(self._merge_long, pieces.take(long_rows).to_pylist()),
                pa.large_binary(),
            ),
        ]
        return arrays.reassemble([matched_rows, *short_batches, long_rows], encoded)

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Encode short pieces as rows of a padded matrix, applying one merge per row each step."""
        content, offsets = arrays.pack_texts(pieces)
        lengths = np.diff(offsets)
        width = lengths.max(initial=0) + 1
        rows = np.arange(len(pieces))
        positions = arrays.concat_ranges(rows * width, lengths)
        ids = np.full(len(pieces) * width, _NO_TOKEN, np.int32)
        ids[positions] = self._byte_ids.take(content)
        ranks = np.full_like(ids, _NO_PAIR)
        ranks[positions[:-1]] = self._byte_pair_ranks.take(
            content[:-1] * np.uint16(256) + content[1:]
        )
        ranks[rows * width + lengths - 1] = _NO_PAIR
        prev_pos, next_pos = (
            np.arange(step, len(ids) + step, dtype=np.int32) for step in (-1, 1)
        )
        while len(rows):
            left = rows * width + ranks.reshape(-1, width).take(rows, axis=0).argmin(
                axis=1
            )
            mergeable = np.flatnonzero(ranks[left] < _NO_PAIR)
            rows, left = rows[mergeable], left[mergeable]
            right, merged_ids = next_pos[left], ranks[left]
            previous = prev_pos[left]
            following = next_pos[right]
            ids[left], ids[right], ranks[right] = merged_ids, _NO_TOKEN, _NO_PAIR
            next_pos[left], prev_pos[following] = following, left
            ranks[left] = self._rank_of(merged_ids, ids[following])
            ranks[previous] = self._rank_of(ids[previous], merged_ids)
        token_positions = positions[ids[positions] != _NO_TOKEN]
        return _ids_to_bytes(
            ids[token_positions],
            np.searchsorted(token_positions, np.arange(len(pieces) + 1) * width),
        )

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one piece of any length using a min-heap of pairs, in O(n log n) for n bytes."""
        get_rank, size = self._ranks.get, len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates = (
            (get_rank(piece[pos : pos + 2]), pos, pos + 1, pos + 2)
            for pos in range(size - 1)
        )
        heap = [pair for pair in candidates if pair[0] is not None]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(piece[start : token_ends[end]])) is not None
            ):
                heappush(heap, (rank, start, end, token_ends[end]))
        ids = [get_rank(piece[pos:end]) for pos, end in enumerate(token_ends) if end]
        return np.array(ids, np.int32).tobytes()

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def _ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.unpacked(ids.astype(np.int32), 4 * offsets)
