"""A vector-approximation file (VA-file) for exact inner product search (Weber et al., 1998).

Each dimension is quantised into roughly equal-frequency cells, and a vector is approximated by its
cells. Scanning the approximations gives lower and upper bounds on every score. Exact vectors are
then read in descending order of upper bound (equivalent to ascending lower bound on distance),
stopping once no unread vector can displace the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of query-vector pairs whose bounds are held in memory at once.
_PAIRS_PER_SCAN = 1 << 20


class SearchResult(NamedTuple):
    """A query's ranked top-k results and the number of exact vectors read to verify them."""

    ids: np.ndarray
    scores: np.ndarray
    reads: int


class ApproximationFile:
    """Index of integer-valued vectors, stored as doubles and quantised to ``bits`` per component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: int) -> None:
        self._ids, self._vectors = ids, vectors
        self._largest = np.abs(vectors).max(axis=0)
        sorted_values = np.sort(vectors.T)
        n_cells = min(2**bits, len(ids))
        self._lows = sorted_values[:, np.arange(n_cells) * len(ids) // n_cells]
        self._highs = self._lows.copy()
        self._cells = np.empty(sorted_values.shape, np.uint8)
        for cells, lows, highs, values in zip(
            self._cells, self._lows, self._highs, vectors.T
        ):
            cells[:] = np.searchsorted(lows, values, "right") - 1
            np.maximum.at(highs, cells, values)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[SearchResult]:
        """Yield each query's top ``k`` results, excluding its own id; ties go to the smaller id."""
        for query_id, query, (lower, upper) in zip(
            query_ids, queries, self.bounds(queries)
        ):
            is_eligible = self._ids != query_id
            eligible_lower = lower[is_eligible]
            threshold = (
                np.partition(eligible_lower, -k)[-k]
                if len(eligible_lower) > k
                else -np.inf
            )
            candidates = np.flatnonzero(is_eligible & (upper >= threshold))
            yield self._read(
                query, candidates[np.argsort(-upper[candidates])], upper, k
            )

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on every vector's score from its cells."""
        lows, highs = (
            np.take_along_axis(e, self._cells, 1) for e in (self._lows, self._highs)
        )
        centres = (highs + lows) / 2
        radii = (highs - lows) / 2
        batch_size = max(_PAIRS_PER_SCAN // len(self._ids), 1)
        for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
            # Allow for rounding error, which is far below 1 unless scores exceed double precision.
            tolerance = (
                np.abs(batch) @ self._largest * (len(centres) + 4) * 2.0**-52
            )[:, None]
            midpoint = batch @ centres
            margin = np.abs(batch) @ radii + tolerance
            lower = midpoint - margin
            upper = midpoint + margin
            # Scores outside the int64 range saturate and tie, so bounds must not distinguish them.
            yield from zip(np.minimum(lower, 2.0**62), np.maximum(upper, -(2.0**62)))

    def _read(
        self, query: np.ndarray, candidates: np.ndarray, upper: np.ndarray, k: int
    ) -> SearchResult:
        ids = self._ids[:0]
        scores = np.zeros(0, np.int64)
        reads = 0
        while reads < len(candidates) and (
            len(ids) < k or upper[candidates[reads]] >= scores[-1]
        ):
            # Grow the batch size with the read count so that many near ties need few iterations.
            batch = candidates[reads : reads + max(k, reads // 2)]
            ids = np.concatenate((ids, self._ids[batch]))
            scores = np.concatenate((scores, self._scores(query, self._vectors[batch])))
            top_k = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            reads = reads + len(batch)
        return SearchResult(ids, scores, reads)

    def _scores(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        if np.abs(query) @ self._largest < 2.0**53:
            return (vectors @ query).astype(np.int64)
        to_int = np.frompyfunc(int, 1, 1)
        return np.clip(to_int(vectors) @ to_int(query), -(2**63), 2**63 - 1).astype(
            np.int64
        )
