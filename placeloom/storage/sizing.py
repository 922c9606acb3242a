"""Measure DataFrames so that broadcast decisions use known sizes instead of estimates."""

import math
import queue
import re
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from placeloom.functions.columns import quoted
from placeloom.session import shuffle_partitions
from placeloom.storage.scratch import checkpoint

OBSERVATION_WAIT_SECONDS = 30
# Target row count for a sort or aggregation task.
ROWS_PER_TASK = 400_000
# Above this partition count, each shuffle writer buffers all its rows. Tasks may therefore grow to
# _MAX_SKEW_FACTOR times the target row count before this limit is exceeded.
_UNBUFFERED_PARTITIONS = 200
_MAX_SKEW_FACTOR = 8
_SAMPLES_PER_TASK = 400
# Hot keys are split into parts smaller than a task, since several may land in the same partition.
_PARTS_PER_TASK = 4
_BYTES_PER_SLOT = 8
# Spark compares its broadcast threshold with compressed file sizes; sizes here are in-memory sizes.
_COMPRESSION_RATIO = 4


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum in-memory bytes to broadcast; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return _COMPRESSION_RATIO * int(amount) * 1024 ** " kmgtp".index(unit or " ")


def fits_one_task(rows: int) -> bool:
    """Return whether the rows fit in one task, making any AQE partition coalescing safe."""
    return rows <= ROWS_PER_TASK


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Estimate a task count that keeps the cluster busy and bounds the rows per task.

    AQE sizes partitions by compressed bytes, but narrow rows take ten times more space in memory.
    """
    target_tasks = math.ceil(rows / ROWS_PER_TASK)
    cores = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(
        cores,
        min(target_tasks, _UNBUFFERED_PARTITIONS),
        math.ceil(target_tasks / _MAX_SKEW_FACTOR),
    )


@dataclass(frozen=True)
class KeySkew:
    """The number of ``tasks`` a table needs and the number of ``parts`` to split each hot key into."""

    tasks: int
    parts: Mapping[Any, int]


def estimate_key_skew(keys_df: DataFrame) -> KeySkew:
    """Estimate skew by sampling a key column. The estimate affects partitioning only, not results.

    A key is hot only if it fills a task by itself, so few keys are collected to the driver.
    """
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    sample_df = keys_df.toDF("key").sample(fraction, seed=0)
    counts_df = sample_df.groupBy("key").agg((count("*") / fraction).alias("rows"))
    hot_key = when(col("rows") > ROWS_PER_TASK, struct("key", "rows"))
    total_rows, hot_keys = counts_df.agg(
        zeroifnull(F.sum("rows")), collect_list(hot_key)
    ).first()
    # A join would not preserve a partition count below the session's shuffle partitions.
    tasks = max(
        estimate_task_count(keys_df.sparkSession, total_rows),
        shuffle_partitions(keys_df.sparkSession),
    )
    rows_per_task = max(total_rows / tasks, ROWS_PER_TASK)
    parts = {
        key: math.ceil(_PARTS_PER_TASK * rows / rows_per_task)
        for key, rows in hot_keys
        if rows > rows_per_task
    }
    return KeySkew(tasks, parts)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and byte size, plus any requested metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply a filter, rename or aggregation that keeps the upper bounds valid."""
        return replace(self, frame=transform(self.frame))

    def widened(self, columns: int) -> "Measured":
        """Increase the size bound for ``columns`` extra columns that add no string data."""
        return replace(self, size=self.size + self.rows * columns * _BYTES_PER_SLOT)

    def exact(self) -> "Measured":
        """Re-measure a reduced DataFrame if its inherited bounds are too large to broadcast."""
        return self if self.is_small else measure(self.frame)


def _row_size_sql(frame: DataFrame) -> str:
    size_exprs = [f"{_BYTES_PER_SLOT * (len(frame.columns) + 1)}L"] + [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
        for field in frame.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    return " + ".join(size_exprs)


def _metric_aggregates(frame: DataFrame, metrics: Mapping[str, str]) -> list[Column]:
    aggregates = {
        "rows": "count(*)",
        "size": f"coalesce(sum({_row_size_sql(frame)}), 0)",
        **metrics,
    }
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items()]


def _to_measured(frame: DataFrame, values: dict[str, Any]) -> Measured:
    return Measured(frame, values.pop("rows"), values.pop("size"), values)


def measure(frame: DataFrame, **metrics: str) -> Measured:
    """Measure a DataFrame that is cheap to recompute. ``metrics`` are SQL aggregates."""
    return _to_measured(
        frame, frame.agg(*_metric_aggregates(frame, metrics)).first().asDict()
    )


def measure_with_counts(frame: DataFrame, **other_dfs: DataFrame) -> Measured:
    """Measure a DataFrame and, in the same action, record row counts of ``other_dfs`` as metrics."""
    counts_df = frame.selectExpr("1L AS rows", f"{_row_size_sql(frame)} AS size")
    for name, other_df in other_dfs.items():
        counts_df = counts_df.unionByName(
            other_df.selectExpr(f"1L AS {name}"), allowMissingColumns=True
        )
    totals_df = counts_df.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns]
    )
    return _to_measured(frame, totals_df.first().asDict())


def save_measured(
    frame: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: str,
) -> Measured:
    """Save and measure a DataFrame in a single pass. ``metrics`` are SQL aggregates."""
    observation = Observation()
    saved_df = save(frame.observe(observation, *_metric_aggregates(frame, metrics)))
    # Observed metrics arrive via Spark's listener bus, which may drop events under heavy load.
    result_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return _to_measured(
            saved_df, dict(result_queue.get(timeout=OBSERVATION_WAIT_SECONDS))
        )
    except queue.Empty:
        return measure(saved_df, **metrics)
