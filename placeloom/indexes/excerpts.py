"""Index-backed extraction that reads only the subgraph the requested records depend on.

A record depends on the facts and labels of its entity and of its ancestor classes and units. This
subgraph (the *excerpt*) is looked up by subject, one hierarchy level at a time, and then passed to
the regular extraction plan. Bounding boxes are resolved through the spatial index, so the cost of
a small box or a short id list scales with the result size rather than the graph size.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from placeloom.indexes.entities import EntityStore
from placeloom.indexes.points import PointIndex
from placeloom.operators.graph import facts
from placeloom.operators.joins import prefilter
from placeloom.operators.traversal import MAX_WALK_LEVELS, reachable_nodes
from placeloom.plans.extraction import (
    ENTITY,
    country_records,
    required_languages,
    required_properties,
)
from placeloom.plans.inheritance import inheritance_properties, transitive_properties
from placeloom.plans.spec import Spec
from placeloom.sources.tables import FACT_COLUMNS, Graph
from placeloom.storage.scratch import materialize, materialize_partitioned
from placeloom.storage.sorted_files import LookupKeys


class IndexedGraph:
    """A graph indexed by ``jobs.search.index_graph``, including any edits applied since."""

    def __init__(self, spark: SparkSession, folder: str):
        self._entities = EntityStore(spark, folder)
        self._points = PointIndex(spark, folder)

    def for_spec(self, spec: Spec) -> Graph:
        """Return a graph that yields the same records for the spec as the full graph.

        This is the subgraph for the spec's bounding box, or the full graph if it has none.
        """
        if bbox := spec.filters.bounding_box:
            return self.excerpt(
                spec, LookupKeys(self._points.within(bbox).select("entity_id"))
            )
        return Graph(
            self._entities.facts.existing().read(), self._entities.labels.read()
        )

    def records_of(self, spec: Spec, ids: DataFrame) -> DataFrame:
        """Return the spec's ``plans.extraction.build_records`` rows for an id column of any size.

        Ids are deduplicated. Nulls, unknown ids and ids filtered out by the spec produce no rows.
        """
        entity_keys = LookupKeys(ids)
        records, _ = country_records(self.excerpt(spec, entity_keys), spec)
        return prefilter(records, ENTITY, entity_keys.measured)

    def excerpt(self, spec: Spec, entity_keys: LookupKeys) -> Graph:
        """Return the subgraph the spec needs for the given entities and their ancestors.

        If a hierarchy is deeper than ``MAX_WALK_LEVELS``, the remaining ancestors are found by a
        path-doubling traversal over all edges.
        """
        fact_table = self._entities.facts.existing()
        hierarchy_props = sorted(
            {*inheritance_properties(spec), *transitive_properties(spec)}
        )

        def lookup_facts(subjects: LookupKeys) -> DataFrame:
            return materialize(
                facts(fact_table.lookup(subjects), *required_properties(spec))
            )

        frontier = entity_keys
        visited = entity_keys.frame
        fact_dfs = []
        for _ in range(MAX_WALK_LEVELS):
            fact_dfs.append(lookup_facts(frontier))
            parents = (
                facts(fact_dfs[-1], *hierarchy_props).selectExpr("o AS key").distinct()
            )
            frontier = LookupKeys(parents.join(visited, "key", "left_anti"))
            if not frontier.count:
                break
            visited = visited.union(frontier.frame)
        else:
            remaining = LookupKeys(
                frontier.frame.union(
                    reachable_nodes(
                        facts(fact_table.read(), *hierarchy_props), frontier.frame
                    )
                )
            )
            fact_dfs.append(lookup_facts(remaining))
            visited = visited.union(remaining.frame)
        labels = self._entities.labels.lookup(LookupKeys(visited))
        required_labels = labels.filter(labels["lang"].isin(*required_languages(spec)))
        triples = reduce(lambda acc, df: acc.union(df), fact_dfs)
        return Graph(
            materialize_partitioned(triples, "p").select(*FACT_COLUMNS),
            materialize(required_labels),
        )
