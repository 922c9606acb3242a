"""Transitive traversal of graphs that may contain cycles, diamonds and high-degree nodes.

All traversals use the same data model:

* *edges* are facts ``(s, p, o)`` directed from ``s`` to ``o``. A path follows a single property
  ``p``, so several hierarchies are traversed in the same Spark jobs.
* *seeds* are rows ``(p, node, mark)``, optionally with a ``value``. The *mark* is the tag to
  propagate.
* The result assigns each node the marks of the seeds it can reach, as one row
  ``(p, node, mark, hops[, value])`` per mark. When several seeds or paths yield the same mark for
  a node, the first row by the ``order_by`` columns is kept.

Marks propagate from the seeds to their descendants, so the cost scales with the size of the
result rather than the number of connected pairs in the graph.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from placeloom.operators.joins import skew_join
from placeloom.operators.sieve import BloomFilter
from placeloom.storage.scratch import checkpoint, materialize
from placeloom.storage.sizing import Measured, save_measured

FEWEST_HOPS = ("hops",)
NEAREST_VALUE = ("hops", "value")
SMALLEST_VALUE = ("value", "hops")

# Maximum number of rows per edge that jump doubling may produce.
MAX_JUMP_GROWTH = 8
# Up to this many jumps are doubled without first estimating the self-join size.
FEW_JUMPS = 16_384
# Depth limit for the breadth-first ancestor search, which scans the edges once per level.
MAX_WALK_LEVELS = 16
# Checkpoints inherit Spark's size estimate, which each self-join squares. Writing a table resets it.
_PASSES_PER_TABLE = 8
# The sum of two hop counts must fit in a 32-bit integer.
_MAX_HOPS = 2**30 - 1


def build_seeds(nodes: DataFrame, link: str) -> DataFrame:
    """Build seeds from a single column of nodes, using each node's id as its mark."""
    return nodes.toDF("node").select(
        lit(link).alias("p"), "node", col("node").alias("mark")
    )


def distinct_parents(edges: DataFrame) -> DataFrame:
    """Return the distinct edge targets as ``(p, node)``."""
    return edges.selectExpr("p", "o AS node").distinct()


def _edges_from(edges: DataFrame, nodes: Measured) -> DataFrame:
    """Return the outgoing edges of the given ``(p, node)`` rows, shuffling few other edges."""
    sources = nodes.reduced(lambda rows: rows.toDF("p", "s"))
    candidates = (
        edges if sources.is_small else BloomFilter(sources).split(edges, ["p", "s"])[0]
    )
    return skew_join(candidates, sources, ["p", "s"], "left_semi")


def inner_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that start at non-leaf nodes. These are few, as most places are leaves."""
    return _edges_from(edges, save_measured(distinct_parents(edges), materialize))


def ancestor_edges(edges: DataFrame, starts: Measured) -> DataFrame:
    """Return a superset of the outgoing edges of all ancestors of the nodes ``s`` in ``starts``.

    The search is breadth-first and shuffles only matching edges as long as the frontier can be
    broadcast. Beyond ``MAX_WALK_LEVELS`` it is cheaper to fall back to all inner edges.
    """
    result = edges.limit(0)
    visited = edges.select("p", "s").limit(0)
    level_edges = skew_join(edges, starts, "s", "left_semi")
    for _ in range(MAX_WALK_LEVELS):
        parents = distinct_parents(level_edges).toDF("p", "s")
        frontier = save_measured(
            parents.join(visited, ["p", "s"], "left_anti"), materialize
        )
        if not frontier.rows:
            return result
        level_edges = materialize(skew_join(edges, frontier, ["p", "s"], "left_semi"))
        result = result.unionByName(level_edges)
        visited = visited.union(frontier.frame)
    return inner_edges(edges)


def _select_best_candidates(
    candidates: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    keys = [name for name in candidates.columns if name not in order_by]
    if order_by == FEWEST_HOPS:
        return candidates.groupBy(*keys).agg(expr("min(hops) AS hops"))
    best = expr(f"min(struct({', '.join(order_by)})) AS best")
    return candidates.groupBy(*keys).agg(best).select(*keys, "best.*")


def _edges_to_jumps(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("p", "s AS node", "o AS mark", "1 AS hops")


def _with_zero_hops(seeds: DataFrame) -> DataFrame:
    return seeds.selectExpr("*", "0 AS hops")


def _follow_jumps(jumps: DataFrame, target_rows: Measured | DataFrame) -> DataFrame:
    """Propagate the rows at each jump's target to its source, summing the hop counts."""
    keyed_jumps = jumps.selectExpr(
        "p", "node AS start", "mark AS node", "hops AS stride"
    )
    columns = (
        target_rows.frame if isinstance(target_rows, Measured) else target_rows
    ).columns
    extra_columns = [name for name in columns if name not in ("node", "hops")]
    return skew_join(keyed_jumps, target_rows, ["p", "node"]).selectExpr(
        "start AS node", "hops + stride AS hops", *extra_columns
    )


def estimate_self_join_rows(jumps: DataFrame) -> float:
    """Return the number of rows that a self-join of the jumps would produce."""
    endpoints = jumps.selectExpr(
        "p", "stack(2, node, 1D, 0D, mark, 0D, 1D) AS (via, leaves, enters)"
    )
    path_counts = endpoints.groupBy("p", "via").agg(
        expr("sum(leaves) * sum(enters) AS paths")
    )
    return path_counts.agg(F.sum("paths")).first()[0]


def checkpoint_pass(rows: DataFrame, iteration: int, **metrics: str) -> Measured:
    """Checkpoint and measure the state of an iterative self-join. ``iteration`` starts at 1."""
    save = checkpoint if iteration % _PASSES_PER_TABLE else materialize
    return save_measured(rows, save, **metrics)


def _checkpoint_best(
    rows: DataFrame, order_by: Sequence[str], iteration: int, **metrics: str
) -> Measured:
    return checkpoint_pass(
        _select_best_candidates(rows, order_by),
        iteration,
        jumps="count_if(is_jump)",
        **metrics,
    )


def _double_jumps(
    state: Measured, order_by: Sequence[str], iteration: int, **metrics: str
) -> Measured:
    """Propagate marks along the jumps and self-join the jumps to double their length."""
    rows = state.frame
    candidates = rows.filter("NOT is_jump").unionByName(
        _follow_jumps(rows.filter("is_jump"), state)
    )
    return _checkpoint_best(candidates, order_by, iteration, **metrics)


def _marks(state: Measured) -> Measured:
    """Extract the marks, materializing a small result so later plans don't overestimate its size."""
    marks = state.reduced(
        lambda rows: rows.filter("NOT is_jump").drop("is_jump", "since")
    )
    return marks.reduced(materialize) if marks.is_small else marks


def spread(
    edges: DataFrame, seeds: DataFrame, order_by: Sequence[str] = FEWEST_HOPS
) -> Measured:
    """Propagate marks over zero or more of exactly the given edges, and save the result.

    Uses pointer jumping. Besides the marks, the saved state holds *jumps*: initially the edges,
    then pairs of nodes that are 2, 4, 8, ... hops apart. A single join propagates the marks and
    doubles the jumps, so a depth of a thousand takes ten iterations. Around high-degree nodes and
    dense subgraphs, doubling would approach all pairs. The jump count is therefore checked against
    a budget, beyond which the traversal falls back to ``_propagate_between_forks``.
    """
    max_hops_expr = "max(IF(is_jump, NULL, hops))"
    initial_jumps = _edges_to_jumps(edges.filter("s != o")).selectExpr(
        "*", "true AS is_jump"
    )
    initial_marks = _with_zero_hops(seeds).selectExpr("*", "false AS is_jump")
    rows = initial_marks.unionByName(initial_jumps, allowMissingColumns=True)
    state = _checkpoint_best(rows, order_by, 1, farthest=max_hops_expr)
    edge_count = state.metrics["jumps"]
    explored_depth = 0
    jump_budget = max(MAX_JUMP_GROWTH * edge_count, FEW_JUMPS)

    for iteration in itertools.count(2):
        # Convergence check: a longer best path would include a node at exactly the explored depth.
        if state.metrics["farthest"] != explored_depth or not state.metrics["jumps"]:
            return _marks(state)
        jumps = state.frame.filter("is_jump")
        if (
            state.metrics["jumps"] > FEW_JUMPS
            and estimate_self_join_rows(jumps) > jump_budget
        ):
            break
        next_state = _double_jumps(state, order_by, iteration, farthest=max_hops_expr)
        if next_state.metrics["jumps"] > jump_budget:
            break
        state = next_state
        explored_depth = 2 * explored_depth + 1
    max_path_length = min(edge_count, _MAX_HOPS)
    return _marks(
        _propagate_between_forks(
            state, order_by, iteration, jump_budget, max_path_length
        )
    )


def _step_between_forks(
    state: Measured, max_out_degree: int, iteration: int
) -> DataFrame:
    """Compute the next state's rows, joining only pairs in which the jump or the mark is new."""
    jumps = state.frame.filter("is_jump")
    marks = state.frame.filter("NOT is_jump")
    forks = save_measured(
        jumps.groupBy("p", "node").count().filter(f"count > {max_out_degree}")
    )
    fork_targets = forks.reduced(lambda rows: rows.selectExpr("p", "node AS mark"))
    jumps_to_forks = skew_join(jumps, fork_targets, ["p", "mark"], "left_semi")
    non_fork_jumps = skew_join(jumps, forks, ["p", "node"], "left_anti")

    is_new = f"since = {iteration - 1}"
    all_targets = state.reduced(lambda _: non_fork_jumps.unionByName(marks))
    delta_targets = state.reduced(
        lambda _: non_fork_jumps.unionByName(marks.filter(is_new))
    )
    propagated = _follow_jumps(jumps.filter(is_new), all_targets).unionByName(
        _follow_jumps(jumps.filter(f"NOT {is_new}"), delta_targets)
    )
    candidates = propagated.filter("NOT (is_jump AND node = mark)").withColumn(
        "since", lit(iteration)
    )
    return marks.unionByName(jumps_to_forks).unionByName(candidates)


def _propagate_between_forks(
    state: Measured,
    order_by: Sequence[str],
    start_iteration: int,
    jump_budget: int,
    max_path_length: int,
) -> Measured:
    """Finish a traversal by extending jumps only through nodes with a low out-degree.

    The remaining nodes are *forks*. A jump that ends at a fork is retained and propagates the
    fork's marks as they arrive. Chains therefore keep halving in length however dense the rest of
    the graph is, and the jump count cannot grow once it exceeds the budget. ``since`` records the
    iteration that produced a row. The loop ends when an iteration improves no mark.
    """
    state = state.reduced(
        lambda rows: rows.withColumn("since", lit(start_iteration - 1))
    )
    for iteration in itertools.count(start_iteration):
        max_out_degree = MAX_JUMP_GROWTH if state.metrics["jumps"] <= jump_budget else 1
        # A jump longer than the longest possible path must contain a cycle.
        rows = _step_between_forks(state, max_out_degree, iteration).filter(
            f"hops <= {max_path_length}"
        )
        improved_expr = f"count_if(NOT is_jump AND since = {iteration})"
        state = _checkpoint_best(
            rows, (*order_by, "since"), iteration, improved=improved_expr
        )
        if not state.metrics["improved"]:
            return state


def _candidates_from_ancestors(
    edges: DataFrame, seeds: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Propagate marks among non-leaf nodes only, then join every edge to its parent's marks."""
    parents = save_measured(distinct_parents(edges), materialize)
    inner_seeds = skew_join(seeds, parents, ["p", "node"], "left_semi")
    return _follow_jumps(
        _edges_to_jumps(edges),
        spread(_edges_from(edges, parents), inner_seeds, order_by),
    )


def reachable_marks(
    edges: DataFrame, seeds: DataFrame, order_by: Sequence[str] = FEWEST_HOPS
) -> DataFrame:
    """Return the marks reachable from each node in zero or more hops."""
    candidates = _with_zero_hops(seeds).unionByName(
        _candidates_from_ancestors(edges, seeds, order_by)
    )
    return _select_best_candidates(candidates, order_by)


def ancestor_marks(
    edges: DataFrame, seeds: DataFrame, order_by: Sequence[str] = FEWEST_HOPS
) -> DataFrame:
    """Return the marks reachable from each node in one or more hops."""
    return _select_best_candidates(
        _candidates_from_ancestors(edges, seeds, order_by), order_by
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair every node with itself and each of its ancestors, along with the minimum hop count."""
    nodes = edges.selectExpr("p", "explode(array(s, o)) AS node").distinct()
    inner_closure = spread(
        inner_edges(edges), distinct_parents(edges).selectExpr("*", "node AS mark")
    )
    ancestors = _select_best_candidates(
        _follow_jumps(_edges_to_jumps(edges), inner_closure).filter("node != mark"),
        FEWEST_HOPS,
    )
    return ancestors.unionByName(
        _with_zero_hops(nodes.selectExpr("*", "node AS mark"))
    ).selectExpr("p AS property", "node AS node_id", "mark AS ancestor_id", "hops")


def reachable_nodes(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``starts`` in one or more hops over any properties."""
    untyped_edges = edges.selectExpr("s", "'any' AS p", "o")
    first_hop = skew_join(untyped_edges, starts.toDF("s"), "s", "left_semi")
    reversed_edges = inner_edges(untyped_edges).selectExpr("o AS s", "p", "s AS o")
    seeds = first_hop.selectExpr("p", "o AS node", "'reached' AS mark")
    return spread(reversed_edges, seeds).frame.select("node")
