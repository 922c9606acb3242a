"""Keep a spec's records up to date from a stream of late and out-of-order edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placeloom.indexes.links import LinkedFacts
from placeloom.indexes.marks import ReachabilityIndex
from placeloom.operators.graph import facts
from placeloom.operators.traversal import SMALLEST_VALUE
from placeloom.plans import inheritance
from placeloom.plans.extraction import (
    ENTITY,
    NAME,
    build_records,
    country_records,
    required_languages,
    required_properties,
)
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sources.tables import SCHEMAS, Graph
from placeloom.storage.commits import claim_folder
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sorted_files import LookupKeys
from placeloom.storage.sorted_table import SortedTable
from placeloom.streaming.runner import INITIAL_TAG, start_foreach_batch


class LiveExport:
    """A spec's incrementally maintained records, equal to a full extraction after every batch.

    ``graph`` is the state before the first edit. The subset the spec needs is indexed once, along
    with the values each class and place inherits, and is never rescanned. A batch reads only the
    entities it edits and the descendants of any class or unit it moves. A folder is bound to the
    spec it was created with, and using it with another spec raises an error.
    """

    def __init__(self, graph: Graph, spec: Spec, folder: str):
        spark = graph.triples.sparkSession
        self._spark = spark
        self._graph = graph
        self._spec = spec
        self._folder = folder
        self._traversed = inheritance.transitive_properties(spec)
        self._inheriting = inheritance.inheritance_properties(spec)
        self._facts = LinkedFacts(spark, folder, [*self._traversed, *self._inheriting])
        self._labels = SortedTable(
            spark,
            join_path(folder, "labels"),
            SCHEMAS["entity_labels"],
            ["id", "lang", "label"],
        )
        self._marks = ReachabilityIndex(
            spark, join_path(folder, "inherited"), SMALLEST_VALUE
        )
        schema = f"{ENTITY} string, {spec.schema}"
        self._records = SortedTable(
            spark, join_path(folder, "records"), schema, [ENTITY]
        )

    def create(self) -> None:
        """Store the initial graph and extract its records, unless already initialized."""
        claim_folder(self._spark, self._folder, self._spec.fingerprint)
        (triples, labels), spec = self._graph, self._spec
        required_labels = labels.filter(labels["lang"].isin(*required_languages(spec)))

        def build_reachability_index() -> None:
            if not self._marks.table.tags():
                self._marks.create(*self._edges_and_seeds(self._graph), INITIAL_TAG)

        def extract_records() -> None:
            if not self._records.tags():
                self._records.replace(
                    materialize(country_records(self._graph, spec)[0]), INITIAL_TAG
                )

        run_concurrently(
            self._spark,
            lambda: self._facts.create(
                facts(triples, *required_properties(spec)), INITIAL_TAG
            ),
            lambda: self._labels.replace(required_labels, INITIAL_TAG),
            build_reachability_index,
            extract_records,
        )

    def follow(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Run the initial extraction or resume, then apply the ``changes`` stream."""
        self.create()
        return start_foreach_batch(changes, self._folder, self.apply, interval)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Insert, update and delete the records affected by a batch of edits."""
        changed_facts = self._facts.apply(
            facts(batch, *required_properties(self._spec)), tag
        )
        affected_ids = changed_facts.select("s")
        moved_keys = LookupKeys(
            inheritance.select_structural_facts(changed_facts, self._spec).select("s")
        )
        if moved_keys.count:
            descendants = self._facts.below(moved_keys, self._traversed)
            changed_nodes = self._marks.update(
                descendants, *self._edges_and_seeds(self._about(descendants)), tag
            )
            affected_ids = affected_ids.union(
                self._facts.to(LookupKeys(changed_nodes), self._inheriting).select("s")
            )
        affected_keys = LookupKeys(affected_ids)
        subgraph = self._about(affected_keys)
        new_records = build_records(
            subgraph, self._spec, self._inherited_by(subgraph.triples)
        )
        self._records.exchange(
            self._records.lookup(affected_keys), new_records.drop(NAME), tag
        )

    def _about(self, entities: LookupKeys) -> Graph:
        return Graph(
            materialize(self._facts.of(entities)), self._labels.lookup(entities)
        )

    def _edges_and_seeds(self, graph: Graph) -> tuple[DataFrame, DataFrame]:
        """Return traversal edges and seeds. Without root types, a class provides only its own name."""
        seeds = inheritance.build_hierarchy_seeds(graph, self._spec)
        if not self._spec.root_types:
            seeds = seeds.filter(seeds["p"] != inheritance.TYPE)
        containment_edges = facts(
            graph.triples, *inheritance.containment_properties(self._spec)
        )
        return (
            inheritance.build_class_edges(graph.triples, self._spec).unionByName(
                containment_edges
            ),
            seeds,
        )

    def _inherited_by(self, triples: DataFrame) -> DataFrame:
        """Return the values inherited from the classes and units that ``triples`` link to."""
        targets = LookupKeys(facts(triples, *self._inheriting).select("o"))
        inherited = self._marks.table.lookup(targets)
        if not self._spec.root_types:
            labeled_graph = Graph(triples, self._labels.lookup(targets))
            seeds = inheritance.build_hierarchy_seeds(labeled_graph, self._spec)
            inherited = inherited.unionByName(
                seeds.filter(seeds["p"] == inheritance.TYPE)
            )
        return inheritance.aggregate_inherited_values(inherited, self._spec)

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._records.read().drop(ENTITY)
