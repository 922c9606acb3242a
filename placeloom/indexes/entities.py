"""Graph storage sorted by subject, for looking up facts and labels by entity id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placeloom.operators.changes import (
    apply_renames,
    latest_fact_edits,
    latest_label_edits,
)
from placeloom.session import run_concurrently
from placeloom.sources.graph_store import graph_to_statements
from placeloom.sources.tables import FACT_COLUMNS, SCHEMAS, Graph
from placeloom.storage.commits import DELETED_COLUMN
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sorted_files import LookupKeys
from placeloom.storage.sorted_table import SortedTable

ABSENT = "absent"


class EntityStore:
    """A graph's deduplicated ``facts`` and ``labels``. A lookup reads one or two pages per entity."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.facts = SortedTable(
            spark, join_path(folder, "facts"), SCHEMAS["triples"], FACT_COLUMNS
        )
        self.labels = SortedTable(
            spark,
            join_path(folder, "labels"),
            SCHEMAS["entity_labels"],
            ["id", "lang", "label"],
        )

    def store(self, graph: Graph) -> None:
        """Overwrite the store with the given graph."""
        run_concurrently(
            self._spark,
            lambda: self.facts.replace(graph.triples),
            lambda: self.labels.replace(graph.labels),
        )

    def apply_changes(self, changes: DataFrame, label_changes: DataFrame) -> None:
        """Apply all edits made since ``store`` was called. This operation is idempotent."""
        self.facts.existing().merge(
            latest_fact_edits(changes).withColumn(DELETED_COLUMN, ~col("holds"))
        )
        label_edits = materialize(latest_label_edits(label_changes))
        stored_labels = self.labels.lookup(LookupKeys(label_edits.select("id")))
        self.labels.exchange(stored_labels, apply_renames(stored_labels, label_edits))

    def about(self, entity_keys: LookupKeys) -> Graph:
        """Return the facts and labels of the given entities."""
        return Graph(
            self.facts.existing().lookup(entity_keys), self.labels.lookup(entity_keys)
        )

    def describe(self, ids: DataFrame) -> DataFrame:
        """Return ``entity_id``, ``row_kind``, ``attribute`` and ``content`` for a column of ids.

        Each id gets one row per fact and per non-empty label. An id with neither gets a single
        ``absent`` row with empty strings. Ids are deduplicated and nulls are ignored.
        """
        entity_keys = LookupKeys(ids)
        triples, labels = self.about(entity_keys)
        statements = materialize(
            graph_to_statements(Graph(triples, labels.filter("label != ''")))
        )
        matched_ids = statements.select("entity_id").distinct()
        missing_ids = entity_keys.frame.toDF("entity_id").join(
            matched_ids, "entity_id", "left_anti"
        )
        placeholders = {
            "row_kind": lit(ABSENT),
            "attribute": lit(""),
            "content": lit(""),
        }
        return missing_ids.withColumns(placeholders).unionByName(statements)
