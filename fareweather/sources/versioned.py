"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be replaced atomically or overwritten while it is being read. Each change is
therefore written to a new directory and committed with a small, numbered manifest that lists the
active directories. A job that fails before committing leaves the previous version intact. Each
table supports one writer at a time. Nothing is deleted; ``ManifestLog.superseded`` lists the
directories that a retention job may remove.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather.operators.columns import union_all
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.literal import empty_table
from fareweather.sources.parquet import write_partitioned

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Manifest:
    """A table version: its named data directories, relative to the root, and commit metadata."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


class ManifestLog:
    """Commit log of manifests for the data directories under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._manifests = HadoopFolder(spark, f"{root}/manifests")

    def current(self) -> Manifest:
        """Return the latest manifest, or an empty version 0 before the first commit.

        Version numbers are contiguous, so a binary search avoids listing the entire history.
        """

        def is_missing(version: int) -> bool:
            return not self._manifests.has(_manifest_name(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return self._load(bisect_left(range(1, upper_bound), True, key=is_missing))

    def path(self, relative_dir: str) -> str:
        """Return the full path of a directory referenced by a manifest."""
        return f"{self._root}/{relative_dir}"

    def new_folder(self) -> str:
        """Return a unique relative directory path, invisible to readers until it is committed."""
        return f"data/{uuid4().hex}"

    def commit(
        self, base: Manifest, folders: Mapping[str, str], **metadata: object
    ) -> None:
        """Commit ``folders`` as a new version. Raises ``FileExistsError`` if ``base`` is stale."""
        manifest = Manifest(base.number + 1, dict(folders), metadata)
        self._manifests.create_text(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )

    def superseded(self, keep: int = 2) -> list[str]:
        """List directories not referenced by the last ``keep`` versions.

        Call this only while no writer is running.
        """
        latest_version = self.current().number
        retained = map(
            self._load,
            {latest_version, *range(max(latest_version - keep, 0) + 1, latest_version)},
        )
        referenced_dirs = {
            folder.split("/")[1]
            for manifest in retained
            for folder in manifest.folders.values()
        }
        all_dirs = HadoopFolder(self._spark, self.path("data")).names()
        return [
            self.path(f"data/{name}")
            for name in all_dirs
            if name not in referenced_dirs
        ]

    def _load(self, version: int) -> Manifest:
        if not version:
            return Manifest()
        return Manifest(
            **json.loads(self._manifests.read_text(_manifest_name(version)))
        )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


class MergeTable:
    """A versioned copy-on-write table in which a merge rewrites only the affected partitions.

    ``partition_expr`` must evaluate to a non-null date or integer, such as the row's day. The
    manifest can store a numeric ``statistic`` per partition for callers to use in pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_expr: Column,
        statistic: Column | None = None,
    ) -> None:
        self._statistic = statistic
        self._spark = spark
        self._root = root
        self._schema = schema
        self._part = partition_expr.cast("string")
        self._versions = ManifestLog(spark, root)
        base = self._versions.current()
        if not base.number:
            self._versions.commit(base, {}, schema=schema.jsonValue(), batch_id=None)

    def parts(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(self._versions.current().folders)

    def statistics(self) -> dict[str, float | None]:
        """Return each partition's ``statistic``, or ``None`` if it was written without one."""
        manifest = self._versions.current()
        return {
            part: manifest.notes.get("statistics", {}).get(part)
            for part in manifest.folders
        }

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        existing_parts = set(self.parts())
        if not existing_parts:
            return existing_parts
        return existing_parts & {
            part for (part,) in df.select(self._part).distinct().collect()
        }

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return read_current(self._spark, self._root, parts)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed to the table."""
        last_batch_id = self._versions.current().notes["batch_id"]
        return last_batch_id is not None and batch_id <= last_batch_id

    def receive(self, changes_df: DataFrame) -> DataFrame:
        """Materialize ``changes_df`` in a staging directory that the next call overwrites."""
        staging_path = f"{self._root}/inbox"
        changes_df.write.parquet(staging_path, mode="overwrite")
        return self._spark.read.schema(changes_df.schema).parquet(staging_path)

    def replace(
        self, parts: Collection[str], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the partitions in ``parts`` with ``df``, which may also add new partitions."""
        base = self._versions.current()
        folder = self._versions.new_folder()
        path = self._versions.path(folder)
        write_partitioned(
            df.select(*self._schema.names, self._part.alias(_PARTITION_COLUMN)),
            path,
            [_PARTITION_COLUMN],
        )
        written_dirs = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in HadoopFolder(self._spark, path).names()
        }
        retained_dirs = {
            part: subdir for part, subdir in base.folders.items() if part not in parts
        }
        if conflicts := sorted(retained_dirs.keys() & written_dirs.keys()):
            raise ValueError(
                f"rows fall into parts that are not being replaced: {conflicts}"
            )
        metadata = (
            base.notes if batch_id is None else {**base.notes, "batch_id": batch_id}
        )
        if self._statistic is not None and written_dirs:
            written_df = self._spark.read.schema(self._schema).parquet(path)
            partition_stats = (
                written_df.groupBy(self._part).agg(self._statistic).collect()
            )
            metadata = {
                **metadata,
                "statistics": self.statistics() | dict(partition_stats),
            }
        self._versions.commit(base, retained_dirs | written_dirs, **metadata)

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes_df`` on ``keys``, which must be unique and non-null in the input."""
        changes_df = self.receive(changes_df)
        affected_parts = self.parts_of(changes_df)
        unchanged_df = self.read(affected_parts).join(changes_df, list(keys), "anti")
        self.replace(affected_parts, unchanged_df.unionByName(changes_df))


class MergeOnReadTable:
    """A versioned merge-on-read table for updates that have no time locality to partition by.

    Changes are appended, and readers keep the latest row per key. Compaction runs once there are
    ``compact_at`` directories, so most upserts write only the changed rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, compact_at: int = 16
    ) -> None:
        self._spark = spark
        self._root = root
        self._compact_at = compact_at
        self._versions = ManifestLog(spark, root)
        base = self._versions.current()
        if not base.number:
            self._versions.commit(base, {}, schema=schema.jsonValue())

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return read_current(self._spark, self._root)

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes_df`` on ``keys``, which must be unique in the input."""
        self._commit(changes_df, keys, keep_earlier=True)
        if len(self._versions.current().folders) >= self._compact_at:
            self._commit(self.read(), keys, keep_earlier=False)

    def _commit(
        self, df: DataFrame, keys: Sequence[str], *, keep_earlier: bool
    ) -> None:
        base = self._versions.current()
        folder = self._versions.new_folder()
        df.write.parquet(self._versions.path(folder))
        folders = (base.folders if keep_earlier else {}) | {
            f"changes-{base.number}": folder
        }
        self._versions.commit(base, folders, **base.notes | {"last_per": list(keys)})


def read_current(
    spark: SparkSession, root: str, parts: Collection[str] | None = None
) -> DataFrame:
    """Read the current snapshot of the ``MergeTable`` or ``MergeOnReadTable`` at ``root``.

    Later writes do not affect the returned DataFrame.
    """
    manifest_log = ManifestLog(spark, root)
    manifest = manifest_log.current()
    if not manifest.number:
        raise FileNotFoundError(f"no table has been stored at {root}")
    schema = StructType.fromJson(manifest.notes["schema"])
    paths = [
        manifest_log.path(folder)
        for part, folder in manifest.folders.items()
        if parts is None or part in parts
    ]
    if not paths:
        return empty_table(spark, schema)
    if "last_per" not in manifest.notes or len(paths) == 1:
        return spark.read.schema(schema).parquet(*paths)
    changes_df = union_all(
        spark.read.schema(schema)
        .parquet(path)
        .withColumn("_order", F.lit(commit_order))
        for commit_order, path in enumerate(paths)
    )
    latest_row = F.max_by(F.struct(*schema.names), "_order").alias("_last")
    return (
        changes_df.groupBy(*manifest.notes["last_per"])
        .agg(latest_row)
        .select("_last.*")
    )
