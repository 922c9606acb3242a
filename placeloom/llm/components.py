"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, chains shrink geometrically, and each node's neighbours are aggregated to their minimum
before the shuffle, so a single component may cover any fraction of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from placeloom.operators.joins import skew_join
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured


def _min_neighbours(edges: DataFrame) -> Measured:
    """Find the minimum of each node and its neighbours, and count the nodes not yet in a star."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    nodes = adjacency.groupBy("node").agg(
        F.min(least("node", "other")).alias("smallest"),
        ((F.min("other") < col("node")) & (count("*") > 1)).alias("unsettled"),
    )
    return save_measured(nodes, materialize, unsettled="count_if(unsettled)")


def _large_star(edges: DataFrame, nodes: Measured) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    targets = nodes.reduced(lambda df: df.selectExpr("node AS low", "smallest"))
    return skew_join(edges, targets, "low").selectExpr("high", "smallest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    targets = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = skew_join(edges, targets, "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node linked to another node in a two-column edge list.

    The root is the smallest node in the component. Edges are undirected and may be duplicated.
    """
    oriented = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(oriented.filter("high <> low").distinct())
    while (nodes := _min_neighbours(edges)).metrics["unsettled"]:
        edges = materialize(_small_star(_large_star(edges, nodes)))
    return nodes.frame.selectExpr("node", "smallest AS root")
