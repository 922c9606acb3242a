"""Keep a graph up to date from a stream of late and out-of-order edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeloom.operators.changes import (
    EDIT_SCHEMA,
    apply_edits,
    latest_fact_edits,
    filter_newer_than_stored,
)
from placeloom.sources.graph_store import write_facts
from placeloom.sources.tables import FACT_COLUMNS, read_table
from placeloom.storage.commits import CommitLog, KeyedTable
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.streaming.runner import INITIAL_TAG, start_foreach_batch


class LiveGraph:
    """A stored graph that is updated from a stream of edits.

    The base facts are written once, partitioned by property. Batches are upserted into a table of
    the latest edit per fact, which is merged on read, so no batch rewrites the graph.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._base = CommitLog(spark, join_path(folder, "base"))
        # Keep removals as tombstones so that an older, late-arriving addition cannot override them.
        self._edits = KeyedTable(
            spark, join_path(folder, "edits"), FACT_COLUMNS, EDIT_SCHEMA
        )

    def follow(
        self, triples: DataFrame, changes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Initialize from ``triples`` or resume, then apply the ``changes`` stream."""
        self._base.commit(INITIAL_TAG, lambda path: write_facts(triples, path))
        return start_foreach_batch(changes, self._folder, self.apply, interval)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Merge a batch of edits."""
        edits = materialize(latest_fact_edits(batch))
        version_columns = ["changed_at", "change_id"]
        self._edits.merge(
            filter_newer_than_stored(
                edits, self._edits.read(), FACT_COLUMNS, version_columns
            ),
            tag,
        )

    def read(self) -> DataFrame:
        """Return the current facts, each with the timestamp of its latest edit, if any."""
        base = read_table(self._spark, self._base.commits()[0].path, "triples")
        current_facts = apply_edits(base, self._edits.read())
        return current_facts.selectExpr(*FACT_COLUMNS, "changed_at AS last_changed_at")
