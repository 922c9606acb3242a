"""Find a hierarchy's strongly connected components (SCCs) without computing its transitive closure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from placeloom.operators.joins import skew_join
from placeloom.operators.traversal import SMALLEST_VALUE, inner_edges, spread
from placeloom.storage.scratch import checkpoint, materialize
from placeloom.storage.sizing import Measured, save_measured


def _trim_dead_end_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with both a predecessor and a successor; no other edge can be part of a cycle."""
    children = edges.selectExpr("p", "s AS o").distinct()
    return skew_join(inner_edges(edges), children, ["p", "o"], "left_semi")


def _compute_colours(edges: DataFrame) -> Measured:
    """Colour each node with its minimum ancestor (``above``) and descendant (``below``).

    Both include the node itself. Nodes are compared in hash order, which splits long chains at
    random points and keeps the number of iterations low.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, s, '+' || p, o, o, '-' || p, s) AS (s, p, o)"
    )
    seeds = bidirectional_edges.selectExpr(
        "p", "explode(array(s, o)) AS node"
    ).selectExpr(
        "*", "'colour' AS mark", "lpad(hex(xxhash64(node)), 16, '0') || node AS value"
    )
    return spread(bidirectional_edges, seeds, SMALLEST_VALUE).reduced(
        lambda df: df.groupBy(expr("substr(p, 2) AS p"), "node").agg(
            expr("min(IF(startswith(p, '+'), value, NULL)) AS above"),
            expr("min(IF(startswith(p, '-'), value, NULL)) AS below"),
        )
    )


def _unresolved_edges(edges: DataFrame, colours: Measured) -> DataFrame:
    """Return edges between unresolved nodes that have matching colours and so may share an SCC."""
    unresolved_nodes = colours.reduced(lambda df: df.filter("above != below"))
    src_colours = unresolved_nodes.reduced(lambda df: df.withColumnRenamed("node", "s"))
    dst_colours = unresolved_nodes.reduced(lambda df: df.withColumnRenamed("node", "o"))
    coloured_edges = skew_join(edges, src_colours, ["p", "s"])
    same_colour_edges = skew_join(
        coloured_edges, dst_colours, ["p", "above", "below", "o"], "left_semi"
    )
    return same_colour_edges.select("s", "p", "o")


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each entity on a cycle, with the minimum id and the size of its SCC.

    Nodes in an SCC have the same colours, and a node whose ``above`` and ``below`` colours match
    belongs to the SCC of the node that colour identifies. Each iteration resolves those components
    and drops all edges between different colours. State is limited to a few rows per node, so
    cycles of any length are supported.
    """
    resolved_nodes = edges.filter("s = o").selectExpr(
        "p", "s AS node", "CAST(NULL AS STRING) AS above"
    )
    pending_edges = inner_edges(edges.filter("s != o")).distinct()
    while (
        remaining := save_measured(_trim_dead_end_edges(materialize(pending_edges)))
    ).rows:
        colours = _compute_colours(remaining.frame)
        resolved_nodes = resolved_nodes.unionByName(
            colours.frame.filter("above = below").drop("below")
        )
        pending_edges = _unresolved_edges(remaining.frame, colours)

    nodes = checkpoint(
        resolved_nodes.groupBy("p", "node").agg(
            expr("coalesce(min(above), node) AS colour"),
            expr("bool_or(above IS NULL) AS links_to_itself"),
        )
    )
    components = nodes.groupBy("p", "colour").agg(
        F.min("node").alias("cycle_id"), count("*").alias("cycle_size")
    )
    return (
        skew_join(nodes, components, ["p", "colour"])
        .filter("links_to_itself OR cycle_size > 1")
        .selectExpr("p AS property", "node AS entity_id", "cycle_id", "cycle_size")
    )
