"""Facts maintained incrementally from an edit stream and indexed by both subject and object."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from placeloom.operators.changes import EDIT_SCHEMA, latest_fact_edits
from placeloom.operators.graph import facts
from placeloom.operators.traversal import MAX_WALK_LEVELS, ancestor_marks
from placeloom.session import run_concurrently
from placeloom.sources.tables import FACT_COLUMNS, SCHEMAS, create_literal_df
from placeloom.storage.commits import DELETED_COLUMN
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import fits_one_task
from placeloom.storage.sorted_files import (
    KEYS_PER_SCAN,
    ROWS_PER_LISTED_KEY,
    LookupKeys,
)
from placeloom.storage.sorted_table import SortedTable


class LinkedFacts:
    """All facts indexed by subject, with a reverse index by object for each property in ``links``.

    Each fact is stored with its latest edit. A removed fact is kept as a tombstone (``holds`` is
    false) so that an older, late-arriving addition cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, links: Sequence[str]):
        self._spark = spark
        schema = f"{EDIT_SCHEMA}, flipped boolean"
        self._by_subject = SortedTable(
            spark, join_path(folder, "by_subject"), schema, FACT_COLUMNS
        )
        paths = {
            link: join_path(folder, "by_object", quote(link, safe="")) for link in links
        }
        self._by_object = {
            link: SortedTable(spark, path, SCHEMAS["triples"], ["o", "s"])
            for link, path in paths.items()
        }

    def _each_link(
        self, write_fn: Callable, df: DataFrame, tag: str
    ) -> list[Callable[[], None]]:
        return [
            partial(write_fn, table, facts(df, link), tag)
            for link, table in self._by_object.items()
        ]

    def create(self, triples: DataFrame, tag: str) -> None:
        """Store the initial snapshot of facts, unless it has already been stored."""
        run_concurrently(
            self._spark,
            lambda: self._by_subject.replace(
                triples.withColumn("holds", lit(True)), tag
            ),
            *self._each_link(SortedTable.replace, triples, tag),
        )

    def apply(self, changes: DataFrame, tag: str) -> DataFrame:
        """Apply a batch of edits and return the facts that it actually added or removed.

        Stale, duplicate and no-op edits are excluded. Replaying a tag returns the same facts.
        """
        if tag not in self._by_subject.tags():
            edits = materialize(latest_fact_edits(changes))
            stored_facts = self._by_subject.lookup(
                LookupKeys(edits.select("s"))
            ).selectExpr(
                *FACT_COLUMNS,
                "struct(changed_at, change_id) AS version",
                "holds AS held",
            )
            newer_edits = edits.join(stored_facts, list(FACT_COLUMNS), "left").filter(
                "version IS NULL OR struct(changed_at, change_id) > version"
            )
            is_changed = expr("holds != coalesce(held, false)")
            self._by_subject.merge(newer_edits.withColumn("flipped", is_changed), tag)
        changed_facts = self._by_subject.merged(tag).filter("flipped")
        link_updates = changed_facts.withColumn(DELETED_COLUMN, ~col("holds"))
        run_concurrently(
            self._spark, *self._each_link(SortedTable.merge, link_updates, tag)
        )
        return changed_facts.select(*FACT_COLUMNS)

    def of(self, subjects: LookupKeys) -> DataFrame:
        """Return the current facts for the given subjects."""
        return self._by_subject.lookup(subjects).filter("holds").select(*FACT_COLUMNS)

    def to(self, objects: LookupKeys, links: Sequence[str]) -> DataFrame:
        """Return the incoming edges of the given objects for the properties in ``links``."""
        return self._stacked(self._by_object[link].lookup(objects) for link in links)

    def _stacked(self, dfs: Iterable[DataFrame]) -> DataFrame:
        empty_df = create_literal_df(self._spark, [], SCHEMAS["triples"])
        return reduce(lambda acc, df: acc.union(df), dfs, empty_df)

    def below(self, roots: LookupKeys, links: Sequence[str]) -> LookupKeys:
        """Return the ``roots`` and all their descendants over any of the properties in ``links``.

        The breadth-first search shuffles only the edges it follows, and reads no others when the
        frontier is small. It falls back to a path-doubling traversal over all edges for very deep
        hierarchies, or when there are so few edges that this is cheaper than scanning them once
        per large frontier.
        """
        visited, frontier, tables = (
            roots.frame,
            roots,
            [self._by_object[link] for link in links],
        )
        edge_count = sum(table.stored_rows() for table in tables)
        is_large = not fits_one_task(edge_count)
        max_listed_keys = max(KEYS_PER_SCAN, edge_count // ROWS_PER_LISTED_KEY)
        for _ in range(MAX_WALK_LEVELS):
            if not frontier.count or not (
                is_large or any(table.is_selective(frontier) for table in tables)
            ):
                break
            children = self.to(frontier, links).selectExpr("s AS key")
            frontier = LookupKeys(
                children.join(visited, "key", "left_anti"), max_listed_keys
            )
            visited = visited.union(frontier.frame)
        if frontier.count:
            edges = self._stacked(table.read() for table in tables).withColumn(
                "p", lit("any")
            )
            seeds = frontier.frame.selectExpr(
                "'any' AS p", "key AS node", "'below' AS mark"
            )
            visited = visited.union(
                ancestor_marks(materialize(edges), seeds).select("node")
            )
        return LookupKeys(visited) if roots.count else roots
