"""Parquet tables with atomic, incremental commits.

Each commit writes a new directory and then adds a marker file. Readers see only directories with
a marker, so a crash never exposes a partial write. Nothing is renamed, overwritten or deleted,
which also suits object stores. Commits are idempotent: each has a tag, and a tag that is already
committed is skipped. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from placeloom.errors import StorageError
from placeloom.functions.columns import quoted
from placeloom.operators.ordering import keep_first
from placeloom.sources.tables import create_literal_df
from placeloom.storage.files import (
    join_path,
    exists,
    list_names,
    get_size_bytes,
    write_text,
)

DELETED_COLUMN = "_deleted"
_COMMIT_MARKER = "_COMMITTED"
_OWNER_MARKER_PREFIX = "_OWNER_"
_SNAPSHOT, _DELTA = "snapshot", "delta"
_NEGLIGIBLE_BYTES = 64 * 1024**2


class Commit(NamedTuple):
    """Metadata of a completed commit."""

    version: int
    kind: str
    tag: str
    path: str


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def claim_folder(spark: SparkSession, folder: str, fingerprint: str) -> None:
    """Mark a directory with its config fingerprint, or raise if it already has a different one."""
    owners = [
        name
        for name in list_names(spark, folder)
        if name.startswith(_OWNER_MARKER_PREFIX)
    ]
    if not owners:
        write_text(spark, join_path(folder, _OWNER_MARKER_PREFIX + fingerprint), "")
    elif owners != [_OWNER_MARKER_PREFIX + fingerprint]:
        raise StorageError(f"{folder} holds the result of another spec")


class CommitLog:
    """An append-only log with one subdirectory per commit."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._seen: dict[str, Commit] = {}

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        for name in list_names(self._spark, self._path):
            folder = join_path(self._path, name)
            if name not in self._seen and exists(
                self._spark, join_path(folder, _COMMIT_MARKER)
            ):
                version, kind, _attempt, tag = name.split("_", 3)
                self._seen[name] = Commit(int(version), kind, unquote(tag), folder)
        return sorted(self._seen.values())

    def has(self, tag: str) -> bool:
        """Return whether ``tag`` has been committed."""
        return any(commit.tag == tag for commit in self.commits())

    def commit(
        self, tag: str, write_fn: Callable[[str], object], kind: str = _DELTA
    ) -> None:
        """Write a new directory with ``write_fn`` and commit it, unless ``tag`` is already committed."""
        commits = self.commits()
        if any(commit.tag == tag for commit in commits):
            return
        version = commits[-1].version + 1 if commits else 1
        name = f"{version:08}_{kind}_{uuid.uuid4().hex[:8]}_{quote(tag, safe='')}"
        write_fn(join_path(self._path, name))
        write_text(self._spark, join_path(self._path, name, _COMMIT_MARKER), "")

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append rows in a single commit."""
        self.commit(tag, rows.write.parquet)

    def read(self, schema: str | StructType, tag: str | None = None) -> DataFrame:
        """Read all commits, or only the one with the given ``tag``."""
        paths = [commit.path for commit in self.commits() if tag in (None, commit.tag)]
        return read_parquet(self._spark, paths, schema)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only a delta, so its cost scales with the batch rather than the table. Reads
    apply the deltas to the latest snapshot. The table is compacted into a new snapshot once there
    are ``max_deltas`` deltas or their total size exceeds both the snapshot's and a minimum size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        max_deltas: int = 32,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._schema = schema
        self._max_deltas = max_deltas
        self._folder = CommitLog(spark, path)

    def tags(self) -> list[str]:
        """Return the committed tags, oldest first."""
        return [commit.tag for commit in self._folder.commits()]

    def _live_paths(self) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent deltas."""
        commits = self._folder.commits()
        snapshot_indexes = [
            index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return [commit.path for commit in commits[max(snapshot_indexes, default=0) :]]

    def _overlay(
        self, base_df: DataFrame, changes: DataFrame, changed_keys_df: DataFrame
    ) -> DataFrame:
        unchanged_df = base_df.join(
            changed_keys_df.select(*self._keys), self._keys, "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        )
        return merged_df.select(*map(quoted, base_df.columns))

    def read(self) -> DataFrame:
        """Read the current table version. Later merges do not affect the returned DataFrame."""
        paths = self._live_paths()
        snapshot_df = read_parquet(self._spark, paths[:1], self._schema)
        if len(paths) < 2:
            return snapshot_df
        schema = f"{self._schema}, {DELETED_COLUMN} boolean, _order int"
        deltas_df = read_parquet(self._spark, paths[1:], schema)
        latest_df = (
            deltas_df
            if len(paths) == 2
            else keep_first(deltas_df, self._keys, [desc("_order")])
        )
        return self._overlay(snapshot_df, latest_df.drop("_order"), deltas_df)

    def replace(self, rows: DataFrame, tag: str) -> None:
        """Replace the table's contents by committing ``rows`` as a new snapshot."""
        self._folder.commit(tag, rows.write.parquet, _SNAPSHOT)

    def merge(self, changes: DataFrame, tag: str) -> None:
        """Upsert ``changes``, deleting keys where ``_deleted`` is true. Keys must be unique."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        paths = self._live_paths()
        if not paths:
            self.replace(
                changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN), tag
            )
        elif self._needs_snapshot(*paths):
            self.replace(self._overlay(self.read(), changes, changes), tag)
        else:
            self._folder.append(changes.withColumn("_order", lit(len(paths))), tag)

    def _needs_snapshot(self, snapshot_path: str, *delta_paths: str) -> bool:
        delta_bytes = sum(get_size_bytes(self._spark, path) for path in delta_paths)
        exceeds_size_limit = delta_bytes > max(
            get_size_bytes(self._spark, snapshot_path), _NEGLIGIBLE_BYTES
        )
        return exceeds_size_limit or len(delta_paths) >= self._max_deltas
