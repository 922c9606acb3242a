"""A materialized reachability view, maintained incrementally with delete-and-rederive (DRed).

Based on Gupta, Mumick and Subrahmanian, "Maintaining Views Incrementally" (1993). When edges or
seeds change, the marks of the changed nodes and their descendants are invalidated. This *region*
covers every node that can be affected. Its marks are rederived from its own edges and seeds and
from the stored marks of its external parents. Stored marks inside the region are never reused, so
a cycle that has been disconnected from a seed cannot retain a stale mark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from placeloom.operators.joins import prefilter, skew_join
from placeloom.operators.traversal import (
    FEWEST_HOPS,
    SMALLEST_VALUE,
    reachable_marks,
    ancestor_marks,
)
from placeloom.storage.scratch import materialize
from placeloom.storage.sorted_files import LookupKeys
from placeloom.storage.sorted_table import SortedTable

_KEY_COLUMNS = ("node", "p", "mark")
_PREFERENCE_SCHEMAS = {FEWEST_HOPS: "hops int", SMALLEST_VALUE: "value string"}


def recompute_reachability(
    edges: DataFrame,
    seeds: DataFrame,
    boundary_marks: DataFrame,
    preference: Sequence[str],
) -> DataFrame:
    """Compute a region's marks from its edges, its seeds and the marks of its external parents."""
    if preference == FEWEST_HOPS:
        seeds = seeds.withColumn("hops", lit(0))
        sources = seeds.unionByName(boundary_marks).withColumnRenamed(
            "hops", "head_start"
        )
        inherited_marks = ancestor_marks(edges, sources).withColumn(
            "hops", expr("hops + head_start")
        )
    else:
        inherited_marks = ancestor_marks(
            edges, seeds.unionByName(boundary_marks), preference
        )
    rank_column = preference[0]
    candidates = seeds.unionByName(inherited_marks.select(*seeds.columns))
    return candidates.groupBy(*_KEY_COLUMNS).agg(F.min(rank_column).alias(rank_column))


class ReachabilityIndex:
    """An index of every ``mark`` reachable from each ``node`` over property ``p``.

    Depending on ``preference``, each row also stores the minimum ``hops`` or the minimum ``value``.
    """

    def __init__(self, spark: SparkSession, path: str, preference: Sequence[str]):
        schema = (
            f"node string, p string, mark string, {_PREFERENCE_SCHEMAS[preference]}"
        )
        self.table = SortedTable(spark, path, schema, _KEY_COLUMNS)
        self._preference = preference

    def create(self, edges: DataFrame, seeds: DataFrame, tag: str) -> None:
        """Build the index from a full graph traversal, unless ``tag`` is already committed."""
        if tag not in self.table.tags():
            self.table.replace(
                materialize(reachable_marks(edges, seeds, self._preference)), tag
            )

    def update(
        self, region: LookupKeys, edges: DataFrame, seeds: DataFrame, tag: str
    ) -> DataFrame:
        """Recompute the marks of a region and return each ``node`` whose marks changed.

        The region must contain every node whose edges or seeds changed, and all their descendants.
        ``edges`` and ``seeds`` are its current state. Replaying a tag returns the same nodes.
        """
        if region.count and tag not in self.table.tags():
            stored_marks = materialize(
                self.table.lookup(LookupKeys(region.frame.union(edges.select("o"))))
            )
            region_nodes = region.measured.reduced(lambda keys: keys.toDF("node"))
            boundary_marks = skew_join(stored_marks, region_nodes, "node", "left_anti")
            new_marks = recompute_reachability(
                edges,
                prefilter(seeds, "node", region_nodes),
                boundary_marks,
                self._preference,
            )
            self.table.exchange(
                prefilter(stored_marks, "node", region_nodes), new_marks, tag
            )
        return self.table.merged(tag).select("node")
