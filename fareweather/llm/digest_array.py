"""A set of string keys stored as a sorted, memory-mapped array of 64-bit xxHash digests.

Spark writes the sorted entries to shared storage and distributes the files to every executor,
including those added later. The first task on an executor converts them to an Arrow IPC file next
to its local copy. All workers on that executor memory-map the same file, so it uses no heap. Each
digest match is verified against the stored key, so hash collisions never cause false positives.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.llm import arrays
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.scratch import new_scratch_path

_ENTRY_SCHEMA = pa.schema(
    {"digest": pa.int64(), "key": pa.string(), "value": pa.string()}
)
_ENTRIES_PER_RUN = 1 << 20


@dataclass(frozen=True)
class DigestFiles:
    """The names of the files distributed to executors, in digest order."""

    names: tuple[str, ...]

    @classmethod
    def publish(cls, entries_df: DataFrame) -> DigestFiles:
        """Sort ``key``/``value`` rows by digest and distribute them to the executors.

        Keys must be unique. The caller is responsible for checking the data size.
        """
        spark = entries_df.sparkSession
        folder = new_scratch_path(spark, "digests")
        hashed_df = entries_df.select(F.xxhash64("key").alias("digest"), "key", "value")
        hashed_df.orderBy("digest").write.option("maxRecordsPerFile", 0).parquet(folder)
        names = tuple(HadoopFolder(spark, folder).names())
        for name in names:
            spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(names)

    def open(self) -> DigestArray:
        """Memory-map the digest array. Must be called from within a Spark task."""
        path = f"{SparkFiles.get(self.names[0])}.arrow"
        if not os.path.exists(path):
            files = (pq.ParquetFile(SparkFiles.get(name)) for name in self.names)
            write_digest_file(
                path,
                (batch for f in files for batch in f.iter_batches(_ENTRIES_PER_RUN)),
            )
        return DigestArray(path)


def write_digest_file(path: str, batches: Iterable[pa.RecordBatch]) -> None:
    """Atomically write sorted (digest, key, value) batches to an uncompressed Arrow IPC file."""
    temp_path = f"{path}.{uuid4().hex}"
    with pa.ipc.new_file(temp_path, _ENTRY_SCHEMA) as writer:
        for batch in filter(len, batches):
            writer.write_batch(batch.cast(_ENTRY_SCHEMA))
    os.replace(temp_path, path)


class DigestArray:
    """A memory-mapped view of a file written by ``write_digest_file``."""

    def __init__(self, path: str) -> None:
        reader = pa.ipc.open_file(pa.memory_map(path))
        self._runs = [reader.get_batch(i) for i in range(reader.num_record_batches)]

    def probe(self, digests: np.ndarray, keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up ``keys`` and return the indices and values of those found, in arbitrary order."""
        order = np.argsort(digests)
        sorted_digests = digests[order]
        positions = [np.zeros(0, int)]
        values = [pa.array([], pa.string())]
        for batch in self._runs:
            stored = batch["digest"].to_numpy()
            in_range = slice(
                sorted_digests.searchsorted(stored[0]),
                sorted_digests.searchsorted(stored[-1], "right"),
            )
            starts = stored.searchsorted(sorted_digests[in_range])
            counts = stored.searchsorted(sorted_digests[in_range], "right") - starts
            query_idx = np.repeat(order[in_range], counts)
            slots = arrays.concat_ranges(starts, counts)
            matches = np.flatnonzero(
                pc.equal(batch["key"].take(slots), keys.take(query_idx))
            )
            positions.append(query_idx[matches])
            values.append(batch["value"].take(slots[matches]))
        return np.concatenate(positions), pa.concat_arrays(values)
