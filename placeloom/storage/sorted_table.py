"""An LSM-style table whose upsert and lookup costs scale with the number of rows involved.

Each merge is committed as a separate sorted *run*, and the newest run containing a row takes
precedence. Recent runs are compacted once there are enough of them and their total size reaches
that of the preceding run. Write and read amplification are therefore both logarithmic.
"""

import uuid
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from placeloom.errors import StorageError
from placeloom.functions.columns import quoted
from placeloom.operators.changes import CHANGE_KIND, diff_tables
from placeloom.operators.ordering import keep_first
from placeloom.storage.commits import DELETED_COLUMN, Commit, CommitLog
from placeloom.storage.sizing import Measured, save_measured
from placeloom.storage.sorted_files import (
    Key,
    LookupKeys,
    SortedFileReader,
    key_range_metrics,
    sorted_files,
    write_sorted,
)

RUNS_PER_COMPACTION = 8

_RUN_COLUMN = "_run"


class SortedTable:
    """A table with the primary key ``identity``, whose first column is the lookup key.

    Writes are atomic. A write whose ``tag`` is already committed is skipped, so it is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, identity: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._identity = list(identity)
        self._schema = f"{schema}, {DELETED_COLUMN} boolean, {_RUN_COLUMN} int"
        self._folder = CommitLog(spark, path)
        self._files_in = cache(partial(sorted_files, spark))

    def tags(self) -> list[str]:
        """Return the committed tags, oldest first."""
        return [commit.tag for commit in self._folder.commits()]

    def existing(self) -> "SortedTable":
        """Return the table, or raise if never written, so a mistyped path is not read as empty."""
        if not self.tags():
            raise StorageError(f"nothing has been stored in {self._path}")
        return self

    def _runs(self) -> list[Commit]:
        """Return active runs, oldest first. A commit's kind is the first version it replaces."""
        runs = []
        for commit in self._folder.commits():
            runs = [*[run for run in runs if run.version < int(commit.kind)], commit]
        return runs

    def _files(self, runs: Sequence[Commit]) -> SortedFileReader:
        files = [file for run in runs for file in self._files_in(run.path)]
        return SortedFileReader(self._spark, files, self._schema, self._identity[0])

    def stored_rows(self) -> int:
        """Return the row count across active runs, which is the table size if it is insert-only."""
        return self._files(self._runs()).rows

    def is_selective(self, keys: LookupKeys) -> bool:
        """Return whether looking up ``keys`` would read only part of the table."""
        return self._files(self._runs()).is_selective(keys)

    def _in_force(self, rows: DataFrame, runs: Sequence[Commit]) -> DataFrame:
        if sum(1 for run in runs if self._files_in(run.path)) > 1:
            rows = keep_first(rows, self._identity, [desc(_RUN_COLUMN)])
        return rows.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN, _RUN_COLUMN)

    def lookup(self, keys: LookupKeys) -> DataFrame:
        """Return the rows matching ``keys``, which may be arbitrarily many."""
        runs = self._runs()
        return self._in_force(self._files(runs).lookup(keys), runs)

    def between(self, ranges: Sequence[tuple[Key, Key]]) -> DataFrame:
        """Return the rows whose key is in any of a few sorted, disjoint, inclusive ranges."""
        runs = self._runs()
        return self._in_force(self._files(runs).between(ranges), runs)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        runs = self._runs()
        base_df = self._in_force(self._files(runs[:1]).read(), runs[:1])
        delta_reader = self._files(runs[1:])
        if not delta_reader.rows:
            return base_df
        unchanged_df = base_df.join(delta_reader.read(), self._identity, "left_anti")
        return self._in_force(delta_reader.read(), runs[1:]).unionByName(unchanged_df)

    def merged(self, tag: str) -> DataFrame:
        """Return the rows written by the merge with ``tag``, with ``_deleted`` marking deletes."""
        commits = [commit for commit in self._folder.commits() if commit.tag == tag]
        return self._files(commits).read().drop(_RUN_COLUMN)

    def _next_version(self) -> int:
        return max((commit.version for commit in self._folder.commits()), default=0) + 1

    def _as_run(self, rows: DataFrame) -> DataFrame:
        defaults = {DELETED_COLUMN: lit(False), _RUN_COLUMN: lit(self._next_version())}
        input_columns = {name: col(quoted(name)) for name in rows.columns}
        columns = defaults | input_columns
        schema = StructType.fromDDL(self._schema)
        return rows.select(
            *[
                columns.get(field.name, lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            ]
        )

    def _commit(
        self,
        run: DataFrame | Measured,
        at_most: int,
        tag: str | None,
        replaces_from: int,
    ) -> None:
        write = partial(write_sorted, run, self._identity, at_most=at_most)
        self._folder.commit(tag or uuid.uuid4().hex[:8], write, str(replaces_from))

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``, deduplicating them and setting missing columns to null.

        The rows are counted before writing, so they should be cheap to recompute.
        """
        if tag not in self.tags():
            self._commit(self._as_run(rows), rows.count(), tag, replaces_from=1)

    def merge(self, changes: DataFrame, tag: str | None = None) -> None:
        """Upsert rows with unique primary keys; rows where ``_deleted`` is true are deletes.

        An empty merge without a tag creates no commit.
        """
        if tag not in self.tags():
            run = save_measured(
                self._as_run(changes), **key_range_metrics(self._identity[0])
            )
            if tag or run.rows:
                self._commit(run, run.rows, tag, self._next_version())
                self._compact()

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, tag: str | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the diff."""
        changes = diff_tables(
            old_df, new_df.select(*map(quoted, old_df.columns)), self._identity
        )
        self.merge(
            changes.withColumn(DELETED_COLUMN, col(CHANGE_KIND) == "removed"), tag
        )

    def _compact(self) -> None:
        runs = self._runs()
        row_counts = [self._files([run]).rows for run in runs]
        for start in range(len(runs) - RUNS_PER_COMPACTION + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                latest_df = keep_first(
                    self._files(runs[start:]).read(),
                    self._identity,
                    [desc(_RUN_COLUMN)],
                )
                # Retain tombstones as long as an older run may contain the deleted row.
                compacted_df = (
                    latest_df if start else latest_df.filter(f"NOT {DELETED_COLUMN}")
                )
                self._commit(
                    compacted_df, sum(row_counts[start:]), None, runs[start].version
                )
                return


class AppendOnlyTable(SortedTable):
    """A table that only receives new rows, so reads need no deduplication across runs."""

    def _in_force(self, rows: DataFrame, runs: Sequence[Commit]) -> DataFrame:
        return rows.drop(DELETED_COLUMN, _RUN_COLUMN)

    def read(self) -> DataFrame:
        """Return a snapshot of the table without a shuffle."""
        runs = self._runs()
        return self._in_force(self._files(runs).read(), runs)
