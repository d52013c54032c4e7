"""Byte-level BPE encoding and decoding with a given rank table.

Texts are pre-tokenized into pieces using vectorized scans. BPE merges run only on the distinct
pieces of a batch slice that are missing from the worker's cache; token ids are then gathered for
all occurrences at once. Neither encoding nor decoding shuffles.
"""

from __future__ import annotations

import os
from base64 import b64decode
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.llm import arrays
from fareweather.llm.batches import with_batch_columns
from fareweather.llm.columns import sanitize_text
from fareweather.llm.pair_merging import BpeMerger
from fareweather.llm.piece_cache import PieceCache
from fareweather.llm.pretokenize import find_piece_starts
from fareweather.operators.joins import BROADCAST_BYTES

# Number of pieces cached per worker (32 MB).
_PIECE_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file. Each line has a Base64-encoded token, a space and its rank."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a rank file from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable).

        Only the driver needs the file. Its contents are serialized with the tasks.
        """
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)
        if path.stat().st_size > BROADCAST_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(path.read_bytes())

    def codec(self) -> Codec:
        """Return the per-process codec for this vocabulary; its cache persists across tasks."""
        return _load_codec(self.content)


class Codec:
    """BPE encoder and decoder for Arrow arrays."""

    def __init__(
        self, ranks: dict[bytes, int], cache_size: int = _PIECE_CACHE_SIZE
    ) -> None:
        self._cache = PieceCache(BpeMerger(ranks).merge, cache_size)
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(n) for n in range(max(by_id) + 2)], pa.large_binary()
        )
        self._lengths = np.diff(arrays.pack_texts(self._tokens)[1])

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and each token's starting byte offset within the text."""
        content, offsets = arrays.pack_texts(texts)
        starts = find_piece_starts(content, offsets)
        pieces = arrays.unpacked(
            content, np.append(starts, len(content))
        ).dictionary_encode()
        distinct_ids = self._cache.ids_of(pieces.dictionary)
        raw_ids, piece_offsets = arrays.pack_texts(distinct_ids.take(pieces.indices))
        ids = raw_ids.view(np.int32)
        list_offsets = piece_offsets[np.searchsorted(starts, offsets)] // 4
        buffer_offsets = arrays.offsets_of(self._lengths.take(ids))[:-1]
        token_offsets = (
            buffer_offsets - np.repeat(offsets[:-1], np.diff(list_offsets))
        ).astype(np.int32)
        return arrays.to_list_array(list_offsets, ids), arrays.to_list_array(
            list_offsets, token_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        list_offsets = arrays.offsets_of(ids.value_lengths().fill_null(0).to_numpy())
        unk_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        content, token_offsets = arrays.pack_texts(tokens)
        is_invalid = ids.is_null().to_numpy(zero_copy_only=False)
        missing = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        is_invalid[np.searchsorted(list_offsets, missing, "right") - 1] = True
        decoded = arrays.unpacked(content, token_offsets[list_offsets]).cast(
            pa.binary()
        )
        return decoded.take(pa.array(np.arange(len(ids)), mask=is_invalid))


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, each token's starting UTF-8 byte offset in the text.

    With ``round_trip``, the ids are also decoded in the same pass into the binary column
    ``decoded``. There are no special tokens. All rows are preserved, including duplicates, and null
    or empty text yields no tokens. Existing columns with the output names are replaced.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = vocabulary.codec()
        ids, offsets = codec.encode(texts)
        return [ids, offsets, codec.decode(ids)] if round_trip else [ids, offsets]

    schema = (
        "token_ids array<int>, token_offsets array<int>"
        + ", decoded binary" * round_trip
    )
    return with_batch_columns(docs, sanitize_text(text), encode, schema)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into the binary column ``decoded``, replacing it if it exists.

    Decoding only part of a text may produce invalid UTF-8. The result is empty for an empty list,
    and null for a null list or one containing a null or unknown id.
    """

    def decode(id_lists: pa.ListArray) -> list[pa.Array]:
        return [vocabulary.codec().decode(id_lists)]

    return with_batch_columns(df, F.col(ids), decode, "decoded binary")


@lru_cache(maxsize=2)
def _load_codec(content: bytes) -> Codec:
    entries = (line.split() for line in content.splitlines() if line)
    return Codec({b64decode(token): int(rank) for token, rank in entries})
