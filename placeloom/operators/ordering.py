"""Compute ranks, limits and medians without moving a whole table or group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, spark_partition_id

from placeloom.errors import SpecError
from placeloom.operators.joins import skew_join
from placeloom.storage.scratch import checkpoint, materialize
from placeloom.storage.sizing import save_measured

ROW_NO = "row_no"
# Limits up to this size use a top-k query, whose final stage runs in a single task.
MAX_TOP_K = 100_000


def keep_first(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows per key, with all their columns."""
    return top_per_group(frame, keys, order_by, count, "_rank").drop("_rank")


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark limits each input partition to ``count`` rows per key before the shuffle, so a hot key
    costs no more than any other.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return frame.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )


def _cumulative_weight_before(
    weight_col: str, keys: Sequence[str], order_by: str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(window) - col(weight_col)


def number_rows(
    frame: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, the 1-based position in a total order of the table or of each group.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes,
    one row per partition and group, go through a window function. Group keys must not be null.
    """
    indexed = materialize(
        frame.orderBy(*within, *order_by).selectExpr(
            "*",
            "0 AS _table",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    group_keys = within or ["_table"]
    keys = [*group_keys, "_slice"]
    partition_stats = indexed.groupBy(*keys).agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    offset = _cumulative_weight_before("size", group_keys, "_slice") - col("first") + 1
    offsets = save_measured(partition_stats.select(*keys, offset.alias("_shift")))
    numbered = skew_join(indexed, offsets, keys).withColumn(
        ROW_NO, expr("_place + _shift")
    )
    return numbered.drop("_table", "_slice", "_place", "_shift")


def first_rows(
    frame: DataFrame, order_by: Sequence[str | Column], limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows of a total order with ``row_no``; ``None`` or 0 returns all."""
    if not limit:
        return number_rows(frame, order_by)
    if limit < 0:
        raise SpecError(f"the limit must not be negative, got {limit}")
    if limit > MAX_TOP_K:
        return number_rows(frame, order_by).filter(col(ROW_NO) <= limit)
    row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return frame.orderBy(*order_by).limit(limit).withColumn(ROW_NO, row_no)


def middle_values(frame: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's exact low and high median as ``lower_middle`` and ``upper_middle``.

    Spark's built-in ``median`` holds all of a group's distinct values in one task. Here the values
    are counted and range-partitioned, and only partitions containing a median rank are searched.
    Null values are ignored. Group keys must not be null.
    """
    value_counts = frame.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    partitioned = checkpoint(
        value_counts.repartitionByRange(*keys, column).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    median_partitions = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum("count").alias("size"))
        .withColumn("start", _cumulative_weight_before("size", keys, "_slice"))
        .withColumn("total", F.sum("size").over(Window.partitionBy(*keys)))
        .selectExpr(
            "*", "(total + 1) DIV 2 AS lower_rank", "total DIV 2 + 1 AS upper_rank"
        )
        .filter("start < upper_rank AND start + size >= lower_rank")
    )
    return (
        skew_join(partitioned, median_partitions, partition_keys)
        .withColumn(
            "before",
            col("start") + _cumulative_weight_before("count", partition_keys, column),
        )
        .filter("before < upper_rank AND before + count >= lower_rank")
        .groupBy(*keys)
        .agg(F.min(column).alias("lower_middle"), F.max(column).alias("upper_middle"))
    )
