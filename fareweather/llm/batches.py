"""Apply NumPy and Arrow functions to a DataFrame column in size-limited batch slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareweather.llm.columns import unused_column_name
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.scratch import new_scratch_path

# Working arrays are several times the size of their input; at this size they stay in the CPU cache.
_MAX_SLICE_BYTES = 1024**2
_PACKAGE = "fareweather"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def with_batch_columns(
    df: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    *,
    keep: Sequence[Column] | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to slices of ``source``.

    Existing columns with the same names are replaced. If ``keep`` is given, only those columns are
    passed through. A slice is about 1 MB, or a single row if that is larger. Does not shuffle.
    """
    added_schema = StructType.fromDDL(schema)
    source = source.alias(unused_column_name(df, *added_schema.names))
    input_df = df.select(*(["*"] if keep is None else keep), source).drop(
        *added_schema.names
    )
    fields = [*input_df.schema.fields[:-1], *added_schema.fields]
    # Use positional aliases so that dotted or duplicate column names are handled safely.
    aliases = [f"c{i}" for i in range(len(fields))]
    output_schema = StructType()
    for alias, field in zip(aliases, fields):
        output_schema.add(alias, field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                *passthrough, values = batch_slice.columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *batch_fn(values)], aliases
                )

    ship_package(df.sparkSession)
    mapped_df = input_df.toDF(*aliases[: len(input_df.columns)]).mapInArrow(
        map_batches, output_schema
    )
    return mapped_df.toDF(*(field.name for field in fields))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors of the application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, module in _modules(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(path, module.read_bytes())
        folder = new_scratch_path(spark, "code")
        name = f"{_PACKAGE}-modules.zip"
        HadoopFolder(spark, folder).create_file(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{name}")
        _shipped_contexts.add(spark.sparkContext)


def _modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.columns[-1].nbytes > _MAX_SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
