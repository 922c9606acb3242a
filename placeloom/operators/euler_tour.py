"""Compute Euler tour (preorder) positions for a forest without a sequential traversal.

A node's position is its parent's position plus one plus the subtree sizes of its earlier siblings.
Subtree sizes are summed bottom-up and these offsets top-down, both by pointer jumping, so a depth
of 20,000 takes 2 x 15 passes over one row per node.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from placeloom.operators.joins import skew_join
from placeloom.operators.traversal import checkpoint_pass
from placeloom.storage.sizing import Measured

NO_PARENT = -1

# Siblings are hashed into this many buckets so a high-fanout node is not handled by a single task.
_SIBLING_GROUPS = 1024


def _run_pointer_jumping(
    df: DataFrame, step_fn: Callable[[Measured], DataFrame]
) -> Measured:
    """Apply ``step_fn`` until every node's ``jump`` pointer has passed its root and is null."""
    for pass_no in count(1):
        state = checkpoint_pass(df, pass_no, jumping="count(jump)")
        if not state.metrics["jumping"]:
            return state
        df = step_fn(state)


def _join_jump_targets(df: DataFrame, targets: Measured) -> DataFrame:
    """Left-join each row to its ``jump`` target. Null keys bypass the shuffle join to avoid skew."""
    if targets.is_small:
        return skew_join(df, targets, "jump", "left")
    joined = skew_join(df.filter("jump IS NOT NULL"), targets, "jump", "left")
    return joined.unionByName(df.filter("jump IS NULL"), allowMissingColumns=True)


def _accumulate_subtree_sizes(state: Measured) -> DataFrame:
    """Run one pointer-jumping step, adding each node's ``size`` to that of its ``jump`` target.

    ``size`` counts the nodes less than one jump below, so these sums cover the doubled distance.
    """
    nodes = state.frame
    next_jumps = state.reduced(
        lambda df: df.selectExpr("node AS jump", "jump AS further")
    )
    own_sizes = _join_jump_targets(nodes, next_jumps).selectExpr(
        "node", "further AS jump", "size"
    )
    descendant_sizes = nodes.filter("jump IS NOT NULL").selectExpr(
        "jump", "NULL", "size"
    )
    agg_exprs = F.max("jump").alias("jump"), F.sum("size").alias("size")
    return own_sizes.union(descendant_sizes).groupBy("node").agg(*agg_exprs)


def _accumulate_ancestor_offsets(state: Measured) -> DataFrame:
    """Run one pointer-jumping step, adding the offsets of each node's ``jump`` target to its own.

    ``enter`` sums the offsets less than one jump above; ``to_fork`` sums those up to the nearest fork.
    """
    ancestors = state.reduced(
        lambda df: df.selectExpr(
            "node AS jump", "struct(jump, enter, to_fork) AS above"
        )
    )
    return _join_jump_targets(state.frame, ancestors).selectExpr(
        "* EXCEPT (jump, enter, to_fork, above)",
        "above.jump",
        "enter + coalesce(above.enter, 0) AS enter",
        "coalesce(to_fork, enter + above.to_fork) AS to_fork",
    )


def _with_parent_offsets(nodes: DataFrame) -> DataFrame:
    """Add ``step``, each node's position relative to its parent. Roots are treated as siblings."""
    # Unlike a plain id, a struct join key still matches when the parent is null.
    bucket_expr = (
        f"struct(parent, pmod(xxhash64(node), {_SIBLING_GROUPS}) AS part) AS siblings"
    )
    bucketed = nodes.selectExpr("*", bucket_expr)
    bucket_totals = bucketed.groupBy("siblings").agg(F.sum("size").alias("total"))
    parent_window = Window.partitionBy("siblings.parent").orderBy(
        "total", "siblings.part"
    )
    bucket_starts = bucket_totals.withColumn(
        "start", F.sum("total").over(parent_window) - col("total")
    )
    bucket_window = Window.partitionBy("siblings").orderBy("size", "node")
    sibling_offset = col("start") + F.sum("size").over(bucket_window) - col("size")
    step = sibling_offset + isnotnull("parent").cast("int")
    return bucketed.join(bucket_starts, "siblings").select(
        *nodes.columns, step.alias("step")
    )


def euler_tour(forest: DataFrame) -> Measured:
    """Compute tour positions for a forest with ``node``, ``parent`` and ``is_fork`` columns.

    A node's subtree occupies the interval ``[enter, leave)``. In the output, ``parent`` and
    ``fork`` are the positions of the parent and of the nearest fork at or above the node.
    Large subtrees are ordered last among their siblings, so long paths share one ``leave``.
    """
    sizes = _run_pointer_jumping(
        forest.selectExpr("node", "parent AS jump", "1L AS size"),
        _accumulate_subtree_sizes,
    )
    offsets = _with_parent_offsets(
        skew_join(forest, sizes.reduced(lambda df: df.drop("jump")), "node")
    )
    initial_state = offsets.selectExpr(
        "node",
        "size",
        "IF(parent IS NULL, NULL, step) AS to_parent",
        "parent AS jump",
        "step AS enter",
        "IF(is_fork, 0L, NULL) AS to_fork",
    )
    return _run_pointer_jumping(initial_state, _accumulate_ancestor_offsets).reduced(
        lambda df: df.selectExpr(
            "node",
            "enter",
            "enter + size AS leave",
            f"coalesce(enter - to_parent, {NO_PARENT}) AS parent",
            "enter - to_fork AS fork",
        )
    )
