"""Materialize intermediate DataFrames to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Directories created by materialize() in this process. Only these are ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "open_notes", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareweather-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application ID for cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/fareweather/{app_id}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and return a DataFrame that reads them back.

    This truncates the lineage and gives the planner the actual table size instead of an estimate.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    for tracked_dfs in _active_scopes.get():
        tracked_dfs.append(materialized_df)
    return materialized_df


@contextmanager
def noted_tables() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread materializes within the block, including in nested calls.

    Pass them to ``release`` once the downstream result has been written.
    """
    tracked_dfs: list[DataFrame] = []
    token = _active_scopes.set((*_active_scopes.get(), tracked_dfs))
    try:
        yield tracked_dfs
    finally:
        _active_scopes.reset(token)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again.

    DataFrames that were not returned by ``materialize`` are ignored.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            spark = df.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in measures.items())
    return materialize(rows.observe(observation, *metric_cols)), observation.get
