"""A fixed-size, direct-mapped cache of token ids for recently merged pieces.

Each piece hashes to one slot, and a new entry evicts the previous one. The slot stores the piece's
bytes as its key, so a collision causes a cache miss and never returns wrong ids. Lookups are
vectorised over a batch of pieces, without creating a Python object per piece.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fareweather.llm import arrays

# A key holds up to 23 bytes plus a length byte. With ten ids, a slot fills one 64-byte cache line.
_KEY_BYTES, _MOST_IDS = 24, 10
_SLOT_DTYPE = np.dtype([("key", "<u8", _KEY_BYTES // 8), ("ids", "<i4", _MOST_IDS)])
_PREFIX_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view("<u8")
_NO_ID = -1


class PieceCache:
    """A read-through cache for ``merge``, which encodes pieces as token ids packed as bytes."""

    def __init__(self, merge: Callable[[pa.Array], pa.Array], n_slots: int) -> None:
        self._merge = merge
        self._slots = np.zeros(n_slots, f"V{_SLOT_DTYPE.itemsize}")

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return packed token ids for non-empty pieces, calling ``merge`` on cache misses.

        Entries too large for a slot are never cached.
        """
        content, offsets = arrays.pack_texts(pieces)
        keys = _build_keys(content, offsets)
        slot_indices = _hash_keys(keys) % np.uint64(len(self._slots))
        entries = self._slots[slot_indices].view(_SLOT_DTYPE)
        is_hit = (entries["key"] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        encoded = self._merge(pieces.take(misses))
        key_fits = np.diff(offsets)[misses] < _KEY_BYTES
        self._store(
            slot_indices[misses[key_fits]],
            keys[misses[key_fits]],
            encoded.filter(key_fits),
        )
        return arrays.reassemble(
            [hits, misses], [_pack_ids(entries["ids"][hits]), encoded]
        )

    def _store(
        self, slot_indices: np.ndarray, keys: np.ndarray, encoded: pa.Array
    ) -> None:
        id_counts = np.diff(arrays.pack_texts(encoded)[1]) // 4
        ids_fit = id_counts <= _MOST_IDS
        entries = np.empty(ids_fit.sum(), _SLOT_DTYPE)
        entries["key"], entries["ids"] = keys[ids_fit], _NO_ID
        id_mask = np.arange(_MOST_IDS) < id_counts[ids_fit, None]
        entries["ids"][id_mask] = arrays.pack_texts(encoded.filter(ids_fit))[0].view(
            np.int32
        )
        self._slots[slot_indices[ids_fit]] = entries.view(self._slots.dtype)


def _build_keys(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded = np.concatenate((content, np.zeros(_KEY_BYTES, np.uint8)))
    byte_windows = np.ndarray(len(content), f"V{_KEY_BYTES}", padded, strides=1)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = byte_windows[offsets[:-1], None].view("<u8") & _PREFIX_MASKS.take(
        lengths, axis=0
    )
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = arrays.mix64(hashes ^ word)
    return hashes


def _pack_ids(padded_ids: np.ndarray) -> pa.Array:
    id_mask = padded_ids != _NO_ID
    return arrays.unpacked(
        padded_ids[id_mask],
        arrays.offsets_of(id_mask.sum(axis=1)) * padded_ids.itemsize,
    )
