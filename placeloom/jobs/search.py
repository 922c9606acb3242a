"""Build and incrementally update graph indexes, and match tables of names against them."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from placeloom.indexes.entities import EntityStore
from placeloom.indexes.names import NameIndex
from placeloom.indexes.points import PointIndex
from placeloom.session import run_concurrently
from placeloom.sinks.tables import write_table
from placeloom.sources.tables import Graph, table_path

log = logging.getLogger(__name__)


class NameMatches(NamedTuple):
    """The persisted results of a name search: the matches and the unmatched queries."""

    matches: DataFrame
    unmatched: DataFrame


def index_graph(graph: Graph, index_dir: str) -> None:
    """Write a graph's entity, name and spatial indexes to one directory."""
    spark = graph.triples.sparkSession
    run_concurrently(
        spark,
        lambda: EntityStore(spark, index_dir).store(graph),
        lambda: NameIndex(spark, index_dir).store(graph.labels),
        lambda: PointIndex(spark, index_dir).store(graph.triples),
    )


def update_indexes(
    changes: DataFrame, label_changes: DataFrame, index_dir: str
) -> None:
    """Apply all changes since ``index_graph`` ran to its indexes, writing only affected data."""
    spark = changes.sparkSession
    run_concurrently(
        spark,
        lambda: EntityStore(spark, index_dir).apply_changes(changes, label_changes),
        lambda: NameIndex(spark, index_dir).apply_changes(label_changes),
        lambda: PointIndex(spark, index_dir).apply_changes(changes),
    )


def match_names(index: NameIndex, names: DataFrame, output_dir: str) -> NameMatches:
    """Look up a column of names in the index and write the ``matches`` and ``unmatched`` tables."""
    matches = write_table(index.search(names), table_path(output_dir, "matches"))
    queries = names.toDF("search_text").dropna().distinct()
    missing = queries.join(
        matches.select("search_text").distinct(), "search_text", "left_anti"
    )
    path = table_path(output_dir, "unmatched")
    unmatched = write_table(missing, path)
    if count := unmatched.count():
        log.warning("%d names match no entity; see %s", count, path)
    return NameMatches(matches, unmatched)
