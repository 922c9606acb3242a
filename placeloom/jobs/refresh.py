"""Incrementally refresh a spec's export, recomputing only the records affected by graph edits."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placeloom.errors import StorageError
from placeloom.jobs.export import Export, write_export
from placeloom.operators.changes import (
    CHANGE_KIND,
    apply_edits,
    apply_renames,
    latest_fact_edits,
    latest_label_edits,
    diff_tables,
)
from placeloom.operators.graph import facts
from placeloom.operators.joins import skew_join
from placeloom.operators.sieve import BloomFilter, filter_by_keys
from placeloom.plans.extraction import (
    ENTITY,
    NAME,
    NAME_ORDER,
    country_entities,
    required_languages,
    required_properties,
    records_for_entities,
)
from placeloom.plans.inheritance import (
    inherited_schema,
    inheritance_properties,
    find_hierarchy_edit_subjects,
)
from placeloom.plans.lineage import (
    LINEAGE_SCHEMA,
    resolve_inherited_labels,
    resolve_lineage,
)
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sources.tables import FACT_COLUMNS, SCHEMAS, Graph, create_literal_df
from placeloom.storage.commits import DELETED_COLUMN, CommitLog, KeyedTable
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

_LINK_COLUMNS = ["p", "o"]


def _find_affected_entities(
    links: DataFrame, old_inherited: DataFrame, new_inherited: DataFrame
) -> DataFrame:
    """Return the entities that link to a class or unit whose inherited values changed."""
    changed_keys = save_measured(
        diff_tables(old_inherited, new_inherited, _LINK_COLUMNS).select(*_LINK_COLUMNS)
    )
    return skew_join(links, changed_keys, _LINK_COLUMNS, "left_semi").select("s")


def _materialize_with_checksum(distinct_df: DataFrame) -> Measured:
    return save_measured(
        distinct_df, materialize, digest="hex(zeroifnull(bit_xor(xxhash64(*))))"
    )


def _apply_keyed_edits(
    rows: DataFrame, edits: Measured, key: Sequence[str], apply_fn: Callable
) -> DataFrame:
    """Apply edits by key, so that each consumer shuffles only the rows that may match an edit."""
    if edits.is_small:
        return apply_fn(rows, edits.frame).select(*rows.columns)
    candidate_df, unaffected_df = BloomFilter(
        edits.reduced(lambda df: df.select(*key))
    ).split(rows, key)
    return (
        apply_fn(candidate_df, edits.frame)
        .select(*rows.columns)
        .unionByName(unaffected_df)
    )


class MaintainedExport:
    """Incrementally maintained records of one spec, equal to a full extraction after each refresh.

    The values inherited from classes and units are stored alongside the records. An entity's record
    depends only on those values and on its own facts and labels, so a refresh recomputes the edited
    entities and those that link to a class or unit whose inherited values changed. Hierarchies are
    traversed again only if an edited fact involves a class, a unit or an entity containing another
    place. Label changes never require a traversal, because the source ids of inherited labels are
    also stored.

    A directory is tied to the spec it was created with; any other spec raises ``StorageError``.
    """

    def __init__(self, spark: SparkSession, spec: Spec, folder: str):
        spec.reserve_columns([CHANGE_KIND])
        self._spark = spark
        self._spec = spec
        self._first_tag = f"spec-{spec.fingerprint}"
        self._schema = f"{ENTITY} string, {NAME} string, {spec.schema}"
        self._records = KeyedTable(
            spark, join_path(folder, "records"), [ENTITY], self._schema
        )
        self._inherited = CommitLog(spark, join_path(folder, "inherited"))
        self._lineage = CommitLog(spark, join_path(folder, "lineage"))
        self._changes = CommitLog(spark, join_path(folder, "changes"))
        if self._inherited.commits() and not self._inherited.has(self._first_tag):
            raise StorageError(f"{folder} holds the export of another spec")

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._records.read().drop(*NAME_ORDER)

    def publish(self, output_dir: str, run_time: date) -> Export:
        """Write the current records as the spec's CSV export."""
        return write_export(self._records.read(), self._spec, output_dir, run_time)

    def create(self, graph: Graph) -> None:
        """Run the initial full extraction from the base graph, unless it has already been done."""
        if not self._records.tags():
            lineage = self._traverse(graph, self._first_tag)
            inherited = self._inherit(lineage, graph, self._first_tag)
            entities = country_entities(graph, self._spec)
            records = records_for_entities(graph, entities, self._spec, inherited)
            self._records.replace(records, self._first_tag)

    def apply_changes(
        self,
        graph: Graph,
        changes: DataFrame | None = None,
        label_changes: DataFrame | None = None,
    ) -> DataFrame:
        """Refresh the records with all fact and label edits made since the ``graph`` snapshot.

        The refresh tag is derived from a checksum of the edits, so the call is idempotent: the same
        edits return the same diff and change nothing, while any further edit starts a new refresh.
        """
        if changes is None:
            changes = create_literal_df(self._spark, [], SCHEMAS["graph_changes"])
        if label_changes is None:
            label_changes = create_literal_df(self._spark, [], SCHEMAS["label_changes"])
        relevant_label_changes = label_changes.filter(
            col("lang").isin(*required_languages(self._spec))
        )
        fact_edits, label_edits = run_concurrently(
            self._spark,
            lambda: _materialize_with_checksum(
                latest_fact_edits(facts(changes, *required_properties(self._spec)))
            ),
            lambda: _materialize_with_checksum(
                latest_label_edits(relevant_label_changes)
            ),
        )
        facts_tag, labels_tag = (
            f"{batch.rows}-{batch.metrics['digest']}"
            for batch in (fact_edits, label_edits)
        )
        facts_already_applied = any(
            last_tag.startswith(f"{facts_tag}-")
            for last_tag in self._records.tags()[-1:]
        )
        pending_edits = (
            fact_edits.frame.limit(0) if facts_already_applied else fact_edits.frame
        )
        updated_graph = Graph(
            _apply_keyed_edits(
                graph.triples.select(*FACT_COLUMNS),
                fact_edits,
                FACT_COLUMNS,
                apply_edits,
            ),
            _apply_keyed_edits(
                graph.labels, label_edits, ["id", "lang"], apply_renames
            ),
        )
        return self.refresh(
            updated_graph,
            pending_edits,
            f"{facts_tag}-{labels_tag}",
            label_edits.frame.select("id"),
        )

    def refresh(
        self,
        updated_graph: Graph,
        edits: DataFrame,
        tag: str,
        renamed_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Update the records to match ``updated_graph`` and return the diff.

        ``edits`` must include at least the latest edit of every fact changed since the last refresh.
        ``renamed_ids`` holds the ids whose labels changed.

        The diff is committed under ``tag`` before it is merged, so a retried or resumed refresh
        with the same tag returns the same diff and merges it exactly once.
        """
        if not self._records.tags():
            raise StorageError("the export must be created before it can be refreshed")
        if not self._changes.has(tag):
            renamed_ids = (
                create_literal_df(self._spark, [], "s string")
                if renamed_ids is None
                else renamed_ids
            )
            affected_ids, inherited = self._reach(
                updated_graph, edits, renamed_ids.toDF("s").distinct(), tag
            )
            existing_df = filter_by_keys(self._records.read(), ENTITY, affected_ids)
            recomputed_df = records_for_entities(
                updated_graph, affected_ids, self._spec, inherited
            )
            self._changes.append(diff_tables(existing_df, recomputed_df, [ENTITY]), tag)
        changes = self._changes.read(f"{CHANGE_KIND} string, {self._schema}", tag)
        is_removed = col(CHANGE_KIND) == "removed"
        self._records.merge(
            changes.withColumn(DELETED_COLUMN, is_removed).drop(CHANGE_KIND), tag
        )
        return changes.drop(*NAME_ORDER)

    def _traverse(self, graph: Graph, tag: str) -> DataFrame:
        if not self._lineage.has(tag):
            self._lineage.append(resolve_lineage(graph.triples, self._spec), tag)
        return self._lineage.read(LINEAGE_SCHEMA, tag)

    def _inherit(self, lineage: DataFrame, graph: Graph, tag: str) -> DataFrame:
        if not self._inherited.has(tag):
            self._inherited.append(
                resolve_inherited_labels(lineage, graph.labels, self._spec), tag
            )
        return self._inherited.read(inherited_schema(self._spec), tag)

    def _behind_records(self, commit_log: CommitLog, schema: str) -> DataFrame:
        """Read the version that matches the current records, ignoring later interrupted refreshes."""
        merged_tags = set(self._records.tags())
        tags = [
            commit.tag for commit in commit_log.commits() if commit.tag in merged_tags
        ]
        if not tags:
            raise StorageError(
                "the export lacks its hierarchies; create it in a new folder"
            )
        return commit_log.read(schema, tags[-1])

    def _renamable(self, entities: DataFrame, renamed_ids: DataFrame) -> DataFrame:
        """Filter ``entities`` to those whose records may be affected by label-only changes.

        A rename can add a record only if a required name was previously treated as missing. Names
        fall back to ids, so this requires a configured null marker or an empty id.
        """
        if self._spec.csv.null_text or not renamed_ids.filter("s = ''").isEmpty():
            return entities
        existing_ids = self._records.read().selectExpr(f"{ENTITY} AS s")
        return filter_by_keys(existing_ids, "s", save_measured(entities.distinct()))

    def _reach(
        self, graph: Graph, edits: DataFrame, renamed_ids: DataFrame, tag: str
    ) -> tuple[Measured, DataFrame]:
        """Return the entities that the edits may affect, and the updated inherited values."""
        old_inherited = self._behind_records(
            self._inherited, inherited_schema(self._spec)
        )
        lineage = self._behind_records(self._lineage, LINEAGE_SCHEMA)
        edited_ids = facts(edits, *required_properties(self._spec)).select("s")
        source_ids = lineage.selectExpr("source AS s").distinct()
        hierarchy_changed = not find_hierarchy_edit_subjects(
            edits, self._spec, old_inherited.select(*_LINK_COLUMNS)
        ).isEmpty()
        affected_ids = renamed_ids
        inherited = old_inherited
        if hierarchy_changed:
            lineage = self._traverse(graph, tag)
        if (
            hierarchy_changed
            or not renamed_ids.join(source_ids, "s", "left_semi").isEmpty()
        ):
            inherited = self._inherit(lineage, graph, tag)
            links = facts(graph.triples, *inheritance_properties(self._spec))
            affected_ids = renamed_ids.union(
                _find_affected_entities(links, old_inherited, inherited)
            )
        if not hierarchy_changed:
            affected_ids = self._renamable(affected_ids, renamed_ids)
        return save_measured(edited_ids.union(affected_ids).distinct()), inherited
