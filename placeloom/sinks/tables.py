"""Parquet table writers and the staged overwrite logic shared by all sinks."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from placeloom.errors import StorageError
from placeloom.functions.columns import quoted
from placeloom.storage.files import (
    join_path,
    exists,
    list_names,
    get_filesystem_and_path,
    move,
    qualify_path,
    write_text,
)

# Hidden sibling directory that stores the previous versions of an output.
BACKUP_DIR = ".replaced"
_OUTPUT_MARKER = "_PLACELOOM"
_IGNORED_NAMES = ("_temporary", ".spark-staging", BACKUP_DIR)
_SALT_BUCKETS = 4


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``StorageError`` if ``path`` contains anything other than this library's output."""
    names = [
        name for name in list_names(spark, path) if not name.startswith(_IGNORED_NAMES)
    ]
    if _OUTPUT_MARKER in names:
        names = [
            name
            for name in names
            if not name.startswith(("part-", "_")) and "=" not in name
        ]
    if names:
        raise StorageError(f"{path} is not an earlier output: it holds {names[-1]!r}")


def _next_version(spark: SparkSession, path: str) -> str:
    """Return a unique backup path for an output, under its sibling ``.replaced`` directory."""
    parent, name = posixpath.split(qualify_path(spark, path))
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return join_path(parent, BACKUP_DIR, version, name)


def _move_if_present(spark: SparkSession, source: str, target: str) -> None:
    if exists(spark, source):
        move(spark, source, target)


def withdraw(spark: SparkSession, path: str, partitions: Iterable[str]) -> None:
    """Soft-delete the given partitions from an output, skipping any that do not exist.

    They are moved to the sibling ``.replaced`` directory, which the library never cleans up.
    """
    backup_path = _next_version(spark, path)
    for partition in partitions:
        _move_if_present(
            spark, join_path(path, partition), join_path(backup_path, partition)
        )


def _swap_with_rollback(spark: SparkSession, staged: str, path: str, kept: str) -> None:
    """Back up ``path`` to ``kept`` and move ``staged`` into place, rolling back on failure."""
    _move_if_present(spark, path, kept)
    try:
        move(spark, staged, path)
    except Exception:
        _move_if_present(spark, kept, path)
        raise


@contextmanager
def _staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``beside`` and delete it recursively on exit."""
    staged = join_path(
        posixpath.dirname(qualify_path(spark, beside)), f".staging-{uuid.uuid4().hex}"
    )
    try:
        yield staged
    finally:
        file_system, hadoop_path = get_filesystem_and_path(spark, staged)
        file_system.delete(hadoop_path, True)


def _list_partitions(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the relative paths of the partition directories ``depth`` levels below ``folder``."""
    partitions = [""]
    for _ in range(depth):
        listings = [
            (parent, list_names(spark, join_path(folder, parent)))
            for parent in partitions
        ]
        partitions = [
            join_path(parent, name)
            for parent, names in listings
            for name in names
            if "=" in name
        ]
    return partitions


def move_files(spark: SparkSession, source: str, path: str, depth: int) -> None:
    """Move fully written part files, ``depth`` partition levels deep, into a table. Resumable."""
    if not list_names(spark, path):
        write_text(spark, join_path(path, _OUTPUT_MARKER), "")
    for partition in _list_partitions(spark, source, depth):
        for name in list_names(spark, join_path(source, partition)):
            if name.startswith("part-"):
                move(
                    spark,
                    join_path(source, partition, name),
                    join_path(path, partition, name),
                )


def append_to_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to this library's Parquet table at ``path`` without modifying existing files."""
    spark = frame.sparkSession
    check_replaceable(spark, path)
    with _staging_folder(spark, path) as staged:
        frame.write.partitionBy(*partition_by).parquet(staged)
        move_files(spark, staged, path, len(partition_by))


def overwrite_output(
    frame: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
    **options: str | bool,
) -> list[str]:
    """Write to ``path``, overwriting any previous output of this library.

    Data is written to a hidden staging directory and then swapped into place, so a failed write
    leaves the previous output readable. ``keep_others`` enables dynamic partition overwrite:
    partitions are swapped one at a time, and those with no rows in ``frame`` are left unchanged.
    Overwritten data is moved to the sibling ``.replaced`` directory rather than deleted. Returns
    the relative paths of the written partitions.
    """
    spark = frame.sparkSession
    check_replaceable(spark, path)
    with _staging_folder(spark, path) as staged:
        frame.write.partitionBy(*partition_by).options(**options).save(
            staged, file_format
        )
        written_partitions = _list_partitions(spark, staged, len(partition_by))
        swap_paths = staged, path, _next_version(spark, path)
        if keep_others and partition_by and exists(spark, path):
            write_text(spark, join_path(path, _OUTPUT_MARKER), "")
            for partition in written_partitions:
                _swap_with_rollback(
                    spark, *[join_path(folder, partition) for folder in swap_paths]
                )
        else:
            write_text(spark, join_path(staged, _OUTPUT_MARKER), "")
            _swap_with_rollback(spark, *swap_paths)
    return written_partitions


def rebalance_for_write(frame: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to avoid small files while spreading large partitions across many tasks.

    Each output partition is salted into a few buckets, and Spark splits any that remain too large.
    """
    if not partition_by:
        return frame
    salted_df = frame.withColumn("_salt", expr(f"pmod(xxhash64(*), {_SALT_BUCKETS})"))
    return salted_df.hint("rebalance", *partition_by, "_salt").drop("_salt")


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Column | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return it, read back from storage.

    ``sort_by`` sorts rows within each file, so that filters on it benefit from data skipping.
    """
    output_df = rebalance_for_write(frame, partition_by)
    if sort_by is not None:
        output_df = output_df.sortWithinPartitions(*partition_by, sort_by)
    overwrite_output(output_df, path, "parquet", partition_by, keep_others)
    return read_with_schema_of(frame, path)


def read_with_schema_of(frame: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema and column order of ``frame``."""
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.select(*map(quoted, frame.columns))
