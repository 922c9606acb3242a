"""Answer reachability queries on a hierarchy without materializing its transitive closure.

Each cycle is condensed into a single node. Each node then keeps one parent, and an Euler tour of
that spanning forest labels it with an interval containing exactly its descendants in the forest.
A node with multiple parents is a *fork*. Only forks store a list of *exits*: the non-tree parents
at or above them. A node's ancestors are the nodes whose interval contains either the node itself
or an exit of its nearest fork.

A chain, tree or cycle of any size therefore needs only one row per node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from placeloom.operators.cycles import find_cycles
from placeloom.operators.euler_tour import NO_PARENT, euler_tour
from placeloom.operators.joins import skew_join
from placeloom.operators.ranges import POSITION, aggregate_over_ranges, with_next_value
from placeloom.operators.traversal import SMALLEST_VALUE, inner_edges, spread
from placeloom.session import run_concurrently
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

# Each item's positions are sorted in chunks of 2^_CHUNK_BITS.
_CHUNK_BITS = 16


def _summarize_parents(edges: DataFrame, extra_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its smallest ``parent``, if any, and whether it has others."""
    links = edges.select("s", "o").union(extra_nodes.selectExpr("*", "NULL"))
    return links.groupBy(col("s").alias("node")).agg(
        F.min("o").alias("parent"), expr("NOT min(o) <=> max(o) AS is_fork")
    )


def _find_cycle_components(edges: DataFrame) -> Measured:
    """Return each node on a cycle with its component id. Plain trees are pruned before searching."""
    inner_df = materialize(inner_edges(edges))
    parent_summary = _summarize_parents(inner_df, inner_df.select("o"))
    single_parent_edges = parent_summary.filter("NOT is_fork").selectExpr(
        "node AS s", "0 AS p", "parent AS o"
    )
    roots = parent_summary.filter("parent IS NULL").selectExpr(
        "0 AS p", "node", "'plain' AS mark"
    )
    tree_nodes = spread(single_parent_edges, roots).reduced(
        lambda df: df.selectExpr("node AS s")
    )
    candidate_edges = materialize(skew_join(inner_df, tree_nodes, "s", "left_anti"))
    return save_measured(find_cycles(candidate_edges).select("entity_id", "cycle_id"))


def _condense_cycles(rows: DataFrame, cycles: Measured, column: str) -> DataFrame:
    """Replace each node in ``column`` that is on a cycle with the cycle's representative node."""
    joined = skew_join(
        rows, cycles.reduced(lambda df: df.toDF(column, "cycle_id")), column, "left"
    )
    return joined.withColumn(column, coalesce("cycle_id", column)).select(*rows.columns)


def _find_fork_exits(links: DataFrame, tour: Measured) -> Measured:
    """Return each ``fork`` with its exits, excluding parents that are already its tree ancestors.

    Exits with the same ``leave`` lie on one path, so only the deepest is kept.
    """
    forks = tour.reduced(
        lambda df: df.filter("fork = enter").selectExpr("node AS s", "enter AS own")
    )
    parents = tour.reduced(lambda df: df.withColumnRenamed("node", "o"))
    fork_edges = materialize(skew_join(skew_join(links, forks, "s"), parents, "o"))
    non_tree_edges = fork_edges.filter("own NOT BETWEEN enter AND leave - 1")
    seeds = non_tree_edges.selectExpr(
        "0 AS p", "own AS node", "leave AS mark", "-enter AS value"
    )
    exit_marks = spread(
        fork_edges.selectExpr("own AS s", "0 AS p", "fork AS o"), seeds, SMALLEST_VALUE
    )
    return exit_marks.reduced(
        lambda df: df.selectExpr("node AS fork", "-value AS exit")
    )


@dataclass(frozen=True)
class IntervalLabels:
    """A reachability index: one ``euler_tour`` row per node, plus the ``exits`` of each fork.

    Nodes on the same cycle share their positions.
    """

    nodes: Measured
    exits: Measured

    def _named(self, *columns: str) -> Measured:
        return self.nodes.reduced(lambda df: df.selectExpr(*columns))

    def _with_exits(self, rows: DataFrame) -> DataFrame:
        """Return the rows, plus a copy of each positioned at every exit of its ``fork``."""
        exit_rows = skew_join(rows, self.exits, "fork").withColumn(
            POSITION, col("exit")
        )
        return rows.unionByName(exit_rows.drop("exit")).drop("fork")

    def with_reach(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate the rows and add ``reaches``: whether ``s`` is ``o`` or a descendant of it."""
        sources = self._named("node AS s", f"enter AS {POSITION}", "fork")
        targets = self._named("node AS o", "enter", "leave")
        labeled_pairs = skew_join(
            skew_join(pairs, sources, "s", "left"), targets, "o", "left"
        )
        in_interval = f"coalesce({POSITION} BETWEEN enter AND leave - 1, s = o)"
        by_pair = self._with_exits(labeled_pairs).groupBy(*pairs.columns)
        return by_pair.agg(expr(f"bool_or({in_interval}) AS reaches"))

    def totals_below(self, members: DataFrame, weights: Sequence[str]) -> DataFrame:
        """Sum the ``weights`` of the distinct items at or below each ``node`` that has any.

        ``members`` assigns each ``item`` to one or more nodes, always with the same weights. An
        item's weights are added at each of its positions and exits, then subtracted at the lowest
        common ancestor (LCA) of each consecutive pair in tour order. Any interval that contains
        some of those positions therefore counts the item exactly once.
        """
        sum_exprs = [F.sum(name).alias(name) for name in weights]
        negated_weights = [f"-{name} AS {name}" for name in weights]
        node_positions = self._named("node", f"enter AS {POSITION}", "fork")
        item_positions = skew_join(members, node_positions, "node").select(
            "item", *weights, POSITION, "fork"
        )
        position_key = struct(POSITION, "fork")
        by_item = item_positions.groupBy("item", *weights)
        item_bounds = by_item.agg(
            F.min(position_key).alias("low"), F.max(position_key).alias("high")
        )
        # Nearly all items belong to one node, so pre-aggregate them by node, and by fork for exits.
        pre_aggregated = item_bounds.groupBy(
            expr("IF(low = high, NULL, item) AS item"), "low"
        ).agg(*sum_exprs)
        pre_aggregated = materialize(pre_aggregated.select("item", *weights, "low.*"))
        single_node_totals = pre_aggregated.filter("item IS NULL").drop("item")
        fork_totals = (
            single_node_totals.filter("fork IS NOT NULL")
            .groupBy("fork")
            .agg(*sum_exprs)
        )
        fork_totals = fork_totals.withColumn(POSITION, col("fork"))

        multi_node_items = skew_join(
            item_positions, pre_aggregated.select("item").dropna(), "item", "left_semi"
        )
        fork_items = fork_totals.selectExpr("*", "fork AS of_fork")
        combined_items = multi_node_items.unionByName(
            fork_items, allowMissingColumns=True
        )
        occurrences = materialize(self._with_exits(combined_items).distinct())
        adjacent_pairs = materialize(
            with_next_value(
                occurrences, ["item", "of_fork"], POSITION, "next", _CHUNK_BITS
            )
            .filter("next IS NOT NULL")
            .groupBy(expr(f"{POSITION} + 1 AS start"), expr("next + 1 AS end"))
            .agg(*sum_exprs)
        )
        # Find each LCA with a range minimum query over the parents of the nodes between the pair.
        parents = self.nodes.frame.selectExpr(f"enter AS {POSITION}", "parent")
        lca_df = aggregate_over_ranges(parents, adjacent_pairs, F.min, self.nodes.rows)
        double_counted = adjacent_pairs.join(
            lca_df.filter(f"parent != {NO_PARENT}"), ["start", "end"]
        )
        deltas = (
            single_node_totals.select(POSITION, *weights)
            .union(occurrences.select(POSITION, *weights))
            .union(fork_totals.selectExpr(POSITION, *negated_weights))
            .union(double_counted.selectExpr("parent", *negated_weights))
        )
        intervals = self.nodes.frame.selectExpr(
            "node", "enter AS start", "leave AS end"
        )
        net_deltas = deltas.groupBy(POSITION).agg(*sum_exprs)
        totals = aggregate_over_ranges(net_deltas, intervals, F.sum, self.nodes.rows)
        return skew_join(intervals, totals, ["start", "end"]).select("node", *weights)


def label_hierarchy(
    links: DataFrame, extra_nodes: DataFrame | None = None
) -> IntervalLabels:
    """Build interval labels for the hierarchy in which each ``s`` is a direct child of ``o``.

    Links may contain duplicates and cycles. ``extra_nodes`` is a single-column DataFrame of nodes
    to include even if they have no links.
    """
    all_nodes = links.selectExpr("explode(array(s, o)) AS node")
    if extra_nodes is not None:
        all_nodes = all_nodes.union(extra_nodes)
    edges = links.filter("s != o").selectExpr("s", "0 AS p", "o")
    cycles, nodes = run_concurrently(
        links.sparkSession,
        lambda: _find_cycle_components(edges),
        lambda: materialize(all_nodes.distinct()),
    )
    dag_edges = _condense_cycles(
        _condense_cycles(edges, cycles, "s"), cycles, "o"
    ).filter("s != o")
    members = _condense_cycles(
        nodes.selectExpr("node AS member", "node"), cycles, "node"
    )
    tour = euler_tour(
        materialize(_summarize_parents(dag_edges, members.select("node")))
    )
    labeled_nodes = (
        skew_join(members, tour, "node")
        .drop("node")
        .withColumnRenamed("member", "node")
    )
    return IntervalLabels(
        *run_concurrently(
            links.sparkSession,
            lambda: save_measured(labeled_nodes, materialize),
            lambda: _find_fork_exits(dag_edges, tour),
        )
    )
