"""Utilities for packed byte buffers, and for spans and groups within flat arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def pack_texts(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Pack non-null texts, each followed by ``terminator``, into a byte buffer and its offsets."""
    texts = texts.cast(pa.large_binary())
    if terminator:
        empty, terminator = (
            pa.scalar(value, texts.type) for value in (b"", terminator)
        )
        texts = pc.binary_join_element_wise(texts, empty, terminator)
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpacked(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def reassemble(positions: Sequence[np.ndarray], parts: Sequence[pa.Array]) -> pa.Array:
    """Combine ``parts`` into one array, placing each element at its given position."""
    positions = np.concatenate(positions)
    order = np.empty_like(positions)
    order[positions] = np.arange(len(positions))
    return pa.concat_arrays(parts).take(order)


def non_whitespace_mask(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: 0, followed by their cumulative sum."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate((content, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(len(content), "<u8", padded, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.astype(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra)
    np.add.at(
        hashes, spans, hash_chunks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes
