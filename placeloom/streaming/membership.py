"""Keep each entity's administrative units up to date as edits change the hierarchy."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from placeloom.indexes.links import LinkedFacts
from placeloom.indexes.marks import ReachabilityIndex
from placeloom.operators.graph import facts
from placeloom.operators.traversal import FEWEST_HOPS
from placeloom.plans.hierarchy import units
from placeloom.plans.spec import Level
from placeloom.session import run_concurrently
from placeloom.storage.commits import claim_folder
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sorted_files import LookupKeys
from placeloom.streaming.runner import INITIAL_TAG, start_foreach_batch
from placeloom.vocabulary import INSTANCE_OF


class UnitMembership:
    """The units containing each entity (itself included) per level, with minimum hop counts.

    A batch recomputes only the entities at or below a link or unit that actually changed, and the
    result matches a full rebuild. A folder is bound to the levels it was created with, and using it
    with other levels raises an error.
    """

    def __init__(self, spark: SparkSession, levels: Sequence[Level], folder: str):
        self._spark = spark
        self._levels = levels
        self._folder = folder
        self._links = sorted({level.link for level in levels if level.classes})
        self._facts = LinkedFacts(spark, folder, self._links)
        self._marks = ReachabilityIndex(spark, join_path(folder, "units"), FEWEST_HOPS)

    def _deciding(self, triples: DataFrame) -> DataFrame:
        """Filter to the facts or edits that link places or classify an entity as a unit."""
        unit_classes = [
            class_id for level in self._levels for class_id in level.classes
        ]
        is_unit_fact = (col("p") == INSTANCE_OF) & col("o").isin(unit_classes)
        return triples.filter(col("p").isin(self._links) | is_unit_fact)

    def _edges_and_seeds(self, triples: DataFrame) -> tuple[DataFrame, DataFrame]:
        seed_exprs = ("p", "unit_id AS node", "concat(level_no, ':', unit_id) AS mark")
        return facts(triples, *self._links), units(triples, self._levels).selectExpr(
            *seed_exprs
        )

    def create(self, triples: DataFrame) -> None:
        """Build the membership table from the initial graph, unless already initialized."""
        level_config = sorted(
            (level.number, level.link, sorted(level.classes)) for level in self._levels
        )
        claim_folder(
            self._spark,
            self._folder,
            hashlib.sha256(repr(level_config).encode()).hexdigest(),
        )
        hierarchy_facts = self._deciding(triples)
        if INITIAL_TAG not in self._marks.table.tags():
            hierarchy_facts = materialize(hierarchy_facts)
        run_concurrently(
            self._spark,
            lambda: self._facts.create(hierarchy_facts, INITIAL_TAG),
            lambda: self._marks.create(
                *self._edges_and_seeds(hierarchy_facts), INITIAL_TAG
            ),
        )

    def follow(
        self, triples: DataFrame, changes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Initialize from ``triples`` or resume, then apply the ``changes`` stream."""
        self.create(triples)
        return start_foreach_batch(changes, self._folder, self.apply, interval)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Apply a batch of edits to the membership table."""
        changed_facts = self._facts.apply(self._deciding(batch), tag)
        descendants = self._facts.below(
            LookupKeys(changed_facts.select("s")), self._links
        )
        self._marks.update(
            descendants,
            *self._edges_and_seeds(materialize(self._facts.of(descendants))),
            tag
        )

    def read(self, entities: DataFrame | None = None) -> DataFrame:
        """Return ``entity_id``, ``level_no``, ``unit_id`` and ``hops`` for all or the given IDs."""
        table = self._marks.table
        return (
            table.read() if entities is None else table.lookup(LookupKeys(entities))
        ).selectExpr(
            "node AS entity_id",
            "int(substring_index(mark, ':', 1)) AS level_no",
            "substr(mark, instr(mark, ':') + 1) AS unit_id",
            "hops",
        )
