"""A hierarchical index for Hamming-distance search (the HA-index of Tang et al., 2015).

When sorted by Gray rank, adjacent fingerprints share many bits. Consecutive fingerprints are
grouped into nodes and consecutive nodes into parents, and each bit is stored in the highest node
whose members all share it. A search accumulates the Hamming distance as it descends and prunes a
subtree as soon as the distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fareweather.llm import arrays

_FANOUT = 4
# Maximum (fingerprint, node) pairs processed per step, to bound a search's memory usage.
_STEP = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit value in the reflected binary Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


@dataclass
class _TreeLevel:
    """One tree level: each node's bit mask, bit values, first member and child offsets."""

    mask: np.ndarray
    pattern: np.ndarray
    first_member: np.ndarray
    child_bounds: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per fingerprint cell. Ids in ``cells`` must be contiguous from 0."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray) -> None:
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.fingerprints = fingerprints[order]
        self._cells = cells[order]
        level = _TreeLevel(
            ~np.zeros_like(fingerprints), self.fingerprints, np.arange(len(order))
        )
        self._levels = [level]
        nodes_per_cell = np.bincount(cells)
        while nodes_per_cell.max() > 1:
            positions = arrays.concat_ranges(
                np.zeros_like(nodes_per_cell), nodes_per_cell
            )
            level = self._factor_out(level, np.flatnonzero(positions % _FANOUT == 0))
            self._levels.append(level)
            nodes_per_cell = -(-nodes_per_cell // _FANOUT)

    @staticmethod
    def _factor_out(children: _TreeLevel, group_starts: np.ndarray) -> _TreeLevel:
        """Move the bits shared by each group of sibling nodes into a new parent node."""
        ones = np.bitwise_and.reduceat(children.pattern & children.mask, group_starts)
        zeros = np.bitwise_and.reduceat(~children.pattern & children.mask, group_starts)
        bounds = np.append(group_starts, len(children.mask))
        children.mask = children.mask & ~np.repeat(ones | zeros, np.diff(bounds))
        return _TreeLevel(
            ones | zeros, ones, children.first_member[group_starts], bounds
        )

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-cell pair within ``radius`` once, as batched ``fingerprints`` indices."""
        all_indices = np.arange(len(self.fingerprints))
        root_frontier = all_indices, self._cells, np.zeros(len(all_indices), np.uint8)
        stack = [(len(self._levels) - 1, *root_frontier)]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > _STEP:
                stack.append((height, *(column[_STEP:] for column in frontier)))
            query, node, distance = (column[:_STEP] for column in frontier)
            level = self._levels[height]
            diff_bits = (self.fingerprints[query] ^ level.pattern[node]) & level.mask[
                node
            ]
            distance = distance + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distance <= radius) & (level.first_member[node] < query)
            )
            if not height:
                yield query[matches], node[matches]
            elif len(matches):
                starts = level.child_bounds[node[matches]]
                counts = level.child_bounds[node[matches] + 1] - starts
                matches = np.repeat(matches, counts)
                children = arrays.concat_ranges(starts, counts)
                stack.append((height - 1, query[matches], children, distance[matches]))

    def leaders(self, radius: int) -> np.ndarray:
        """Map each fingerprint to the first fingerprint of its connected component within its cell.

        Edges are merged with union-find as they are found and never stored, even for dense cells.
        """
        parent = np.arange(len(self.fingerprints))
        for left, right in self.links(radius):
            while len(unmerged := np.flatnonzero(parent[left] != parent[right])):
                left = parent[left[unmerged]]
                right = parent[right[unmerged]]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
        return self.fingerprints[parent]
