"""Range aggregations over integer positions that avoid a cross join, using dyadic decomposition.

A *block* of level ``k`` is ``2^k`` consecutive positions that start at a multiple of that size. Any
range decomposes into at most two blocks per level, and any position lies in one block per level,
so a range join becomes an equi-join with logarithmically many rows per input row. Positions are
non-negative, and ranges are half-open: ``[start, end)``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    shiftright,
)

from placeloom.functions.columns import quoted
from placeloom.operators.joins import skew_join

POSITION = "_position"

_BLOCK_KEYS = ("_level", "_block")
# Blocks are exploded in chunks of at most 2^_CHUNK_LEVEL positions to spread them across tasks.
_CHUNK_LEVEL = 12


def _split_into_blocks(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each row into one row per block of its range."""
    levels = f"explode(sequence(0, length(bin({end} - {start})) - 1)) AS _level"
    bounds_df = ranges.selectExpr("*", levels).selectExpr(
        "*",
        f"-shiftright(-{start}, _level) AS _low",
        f"shiftright({end}, _level) AS _high",
    )
    boundary_blocks = (
        "array(IF(_low % 2 = 1, _low, NULL), IF(_high % 2 = 1, _high - 1, NULL))"
    )
    blocks = bounds_df.filter("_low < _high").withColumn(
        "_block", expr(f"explode({boundary_blocks})")
    )
    return blocks.filter("_block IS NOT NULL").drop("_low", "_high")


def _aggregate_columns(
    aggregate: Callable[[str], Column], columns: Sequence[str]
) -> list[Column]:
    return [aggregate(quoted(name)).alias(name) for name in columns]


def aggregate_over_ranges(
    points: DataFrame, ranges: DataFrame, aggregate: Callable[[str], Column], size: int
) -> DataFrame:
    """Compute the sum or minimum of the points in each distinct ``start`` and ``end`` range.

    Ranges with no points are omitted. ``points`` must have a ``_position`` below ``size``;
    ``aggregate`` is applied to all its other columns.
    """
    agg_exprs = _aggregate_columns(
        aggregate, [name for name in points.columns if name != POSITION]
    )
    levels = explode(lit(list(range(max(size.bit_length(), 1)))))
    point_blocks = points.withColumn("_level", levels).selectExpr(
        "*", f"shiftright({POSITION}, _level) AS _block"
    )
    range_blocks = _split_into_blocks(
        ranges.select("start", "end").distinct(), "start", "end"
    )
    joined = skew_join(
        range_blocks, point_blocks.groupBy(*_BLOCK_KEYS).agg(*agg_exprs), _BLOCK_KEYS
    )
    return joined.groupBy("start", "end").agg(*agg_exprs)


def min_at_positions(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, in_place: bool = False
) -> DataFrame:
    """Return each value column's minimum per key and ``_position``, over the rows that cover it.

    Set ``in_place`` to skip the repartition when the rows are already partitioned by key and the
    keys span ranges of similar length.
    """
    min_exprs = _aggregate_columns(
        F.min, [name for name in rows.columns if name not in (*keys, start, end)]
    )
    blocks = (
        _split_into_blocks(rows, start, end)
        .groupBy(*keys, *_BLOCK_KEYS)
        .agg(*min_exprs)
    )
    spans = blocks.selectExpr(
        "*",
        "shiftleft(_block, _level) AS _first",
        "shiftleft(_block + 1, _level) - 1 AS _last",
    )
    chunk_size = 1 << _CHUNK_LEVEL
    chunk_range = f"_first DIV {chunk_size}, _last DIV {chunk_size}"
    chunks = spans.selectExpr("*", f"explode(sequence({chunk_range})) AS _chunk")
    position_range = f"greatest(_first, _chunk * {chunk_size}), least(_last, (_chunk + 1) * {chunk_size} - 1)"
    partitioned_df = chunks if in_place else chunks.repartition(*keys, "_chunk")
    exploded_df = partitioned_df.selectExpr(
        "*", f"explode(sequence({position_range})) AS {POSITION}"
    )
    return exploded_df.groupBy(*keys, "_chunk", POSITION).agg(*min_exprs).drop("_chunk")


def with_next_value(
    rows: DataFrame, keys: Sequence[str], column: str, name: str, bits: int
) -> DataFrame:
    """Add column ``name`` with the key's next larger value of ``column``, or null for the last.

    Values must be distinct integers within each key. This is a skew-safe ``lead``: rows are first
    windowed in chunks of ``2^bits`` values, and only each chunk's first and last rows enter the
    per-key window, so a hot key is never shuffled whole into one partition.
    """
    chunk_window = Window.partitionBy(*keys, shiftright(column, bits)).orderBy(column)
    local_df = rows.withColumns(
        {
            name: lead(column).over(chunk_window),
            "_before": lag(column).over(chunk_window),
        }
    )
    boundary_df = local_df.filter(isnull(name) | isnull("_before")).withColumn(
        "_is_last", isnull(name)
    )
    cross_chunk_df = boundary_df.withColumn(
        name, lead(column).over(Window.partitionBy(*keys).orderBy(column))
    )
    combined_df = local_df.filter(isnotnull(name)).unionByName(
        cross_chunk_df.filter("_is_last").drop("_is_last")
    )
    return combined_df.drop("_before")
