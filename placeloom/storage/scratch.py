"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from placeloom.errors import StorageError
from placeloom.session import by_default
from placeloom.storage.files import join_path, get_filesystem_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# The current scratch directory: a randomly named subdirectory of the shared directory.
_SCRATCH_FOLDER = ContextVar("scratch_folder", default=f"placeloom-{uuid.uuid4().hex}")
_INIT_LOCK = threading.Lock()
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Configuring it is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _INIT_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise StorageError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="placeloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's current scratch directory."""
    return join_path(
        get_shared_folder(spark),
        _SCRATCH_FOLDER.get(),
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's current scratch directory."""
    fs, hadoop_path = get_filesystem_and_path(
        spark, join_path(get_shared_folder(spark), _SCRATCH_FOLDER.get())
    )
    fs.delete(hadoop_path, True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit."""
    token = _SCRATCH_FOLDER.set(join_path(_SCRATCH_FOLDER.get(), uuid.uuid4().hex))
    try:
        yield
    finally:
        cleanup_scratch(spark)
        _SCRATCH_FOLDER.reset(token)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for column pruning and accurate size stats.

    Partition columns come last in the result, and filters on them use partition pruning.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_partitioned(frame: DataFrame, column: str) -> DataFrame:
    """Materialize a DataFrame partitioned by a low-cardinality column.

    Concurrent writers let each task keep one file open per value instead of sorting its rows first.
    """
    with by_default(frame.sparkSession, {_OPEN_FILES_SETTING: str(_MAX_OPEN_FILES)}):
        return materialize(frame, partition_by=[column])


def checkpoint(frame: DataFrame) -> DataFrame:
    """Write a reliable checkpoint, which is cheaper than ``materialize`` for narrow rows."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
