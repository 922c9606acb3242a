"""Diff two full graph snapshots to produce the edits that incremental jobs consume."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from placeloom.operators.ordering import ROW_NO, number_rows
from placeloom.session import run_concurrently
from placeloom.sinks.tables import write_table
from placeloom.sources.tables import FACT_COLUMNS, SCHEMAS, Graph, table_path
from placeloom.storage.scratch import materialize


class GraphEdits(NamedTuple):
    """The tables ``graph_changes`` and ``label_changes``."""

    changes: DataFrame
    label_changes: DataFrame


def _union_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )


def diff_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct facts present in only one snapshot, as ``add`` or ``remove`` changes."""
    flagged_facts = (
        _union_old_and_new(old, new)
        .groupBy(*FACT_COLUMNS)
        .agg(
            expr("bool_and(is_new) AS is_added"),
            expr("bool_and(NOT is_new) AS is_removed"),
        )
    )
    change_kind = "IF(is_added, 'add', 'remove') AS change_kind"
    return flagged_facts.filter("is_added OR is_removed").selectExpr(
        *FACT_COLUMNS, change_kind
    )


def diff_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``set`` and ``remove`` changes for the smallest non-empty label per id and language."""
    grouped = _union_old_and_new(old, new).filter("label != ''").groupBy("id", "lang")
    label_pairs = grouped.agg(
        expr("min(IF(is_new, NULL, label)) AS old_label"),
        expr("min(IF(is_new, label, NULL)) AS label"),
    )
    change_kind = "IF(label IS NULL, 'remove', 'set') AS change_kind"
    return label_pairs.filter("NOT label <=> old_label").selectExpr(
        "id", "lang", "label", change_kind
    )


def derive_edits(
    old: Graph,
    new: Graph,
    changed_at: datetime,
    output_dir: str,
    first_change_id: int = 1,
) -> GraphEdits:
    """Write the edits that transform ``old`` into ``new``, overwriting any previous output.

    ``changed_at`` is used as both the change time and the arrival time, and is treated as UTC if
    naive. Each table assigns ids from ``first_change_id`` in a deterministic order, so a rerun
    writes the same rows. Identical graphs produce empty tables.
    """
    timestamp = lit(changed_at if changed_at.tzinfo else changed_at.replace(tzinfo=UTC))
    change_id = col(ROW_NO) + (first_change_id - 1)
    metadata_columns = {
        "change_id": change_id,
        "changed_at": timestamp,
        "received_at": timestamp,
    }

    def write_edits(diff_df: DataFrame, table_name: str) -> DataFrame:
        numbered = number_rows(materialize(diff_df), diff_df.columns)
        edits = numbered.withColumns(metadata_columns).select(
            *StructType.fromDDL(SCHEMAS[table_name]).names
        )
        return write_table(edits, table_path(output_dir, table_name))

    edit_tables = run_concurrently(
        old.triples.sparkSession,
        lambda: write_edits(diff_facts(old.triples, new.triples), "graph_changes"),
        lambda: write_edits(diff_labels(old.labels, new.labels), "label_changes"),
    )
    return GraphEdits(*edit_tables)
