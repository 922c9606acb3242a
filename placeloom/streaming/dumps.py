"""Load dump files into a graph store as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeloom.indexes.entities import EntityStore
from placeloom.session import run_concurrently
from placeloom.sinks.tables import rebalance_for_write, move_files
from placeloom.sources.graph_store import (
    fact_sort_order,
    malformed_lines,
    statements_to_graph,
)
from placeloom.sources.ntriples import (
    DEFAULT_NAMESPACES,
    Namespaces,
    parse_loadable_lines,
)
from placeloom.sources.tables import Graph, read_table_or_empty, table_path
from placeloom.storage.commits import DELETED_COLUMN, CommitLog
from placeloom.storage.files import join_path, exists
from placeloom.storage.scratch import materialize
from placeloom.storage.sorted_files import LookupKeys
from placeloom.storage.sorted_table import SortedTable
from placeloom.streaming.runner import INITIAL_TAG, start_foreach_batch


class IncrementalGraphStore:
    """A graph store of deduplicated facts and labels, with the same layout as a batch load.

    The ``by_subject`` folder is an ``EntityStore`` that indexes the same graph. Each batch looks up
    its subjects there instead of scanning the store, and the stream itself is stateless. New rows
    are committed to the index first, then staged and moved into the plain tables as whole files.
    Both steps are idempotent, so replaying a batch is safe.

    A store created by a batch load is indexed before the first batch. From then on, this job must
    be its only writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespaces: Namespaces = DEFAULT_NAMESPACES,
    ):
        self._spark = spark
        self._folder = folder
        self._namespaces = namespaces
        self._known = EntityStore(spark, join_path(folder, "by_subject"))
        self._malformed = CommitLog(spark, join_path(folder, "malformed_lines"))

    def follow(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start loading the dump ``lines`` stream, resuming from the checkpoint if there is one."""
        return start_foreach_batch(lines, self._folder, self.apply, interval)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Load a batch of lines and quarantine the malformed ones."""
        parsed = materialize(parse_loadable_lines(batch, self._namespaces))
        batch_graph = statements_to_graph(parsed)
        run_concurrently(
            self._spark,
            lambda: self._add_new(
                batch_graph.triples, self._known.facts, "triples", ["p"], tag
            ),
            lambda: self._add_new(
                batch_graph.labels, self._known.labels, "entity_labels", [], tag
            ),
            lambda: self._malformed.append(malformed_lines(parsed), tag),
        )

    def _add_new(
        self,
        df: DataFrame,
        index: SortedTable,
        table: str,
        partition_by: Sequence[str],
        tag: str,
    ) -> None:
        path = table_path(self._folder, table)
        if not index.tags() and exists(self._spark, path):
            index.replace(
                read_table_or_empty(self._spark, self._folder, table), INITIAL_TAG
            )
        if tag not in index.tags():
            existing_df = index.lookup(LookupKeys(df.select(df.columns[0])))
            index.merge(df.distinct().join(existing_df, df.columns, "left_anti"), tag)
        new_df = rebalance_for_write(
            index.merged(tag).drop(DELETED_COLUMN), partition_by
        )
        if partition_by:
            new_df = new_df.sortWithinPartitions(*partition_by, fact_sort_order())
        staging = CommitLog(
            self._spark, join_path(self._folder, "_arrivals", table, tag)
        )
        staging.commit(tag, new_df.write.partitionBy(*partition_by).parquet)
        move_files(self._spark, staging.commits()[0].path, path, len(partition_by))

    def read(self) -> Graph:
        """Return the graph loaded so far."""
        tables = ("triples", "entity_labels")
        return Graph(
            *[read_table_or_empty(self._spark, self._folder, table) for table in tables]
        )

    def malformed_lines(self) -> DataFrame:
        """Return the quarantined lines with their source file names."""
        return self._malformed.read("file_name string, line_text string")
