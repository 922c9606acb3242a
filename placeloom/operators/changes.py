"""Apply edits to a graph, and compare versions of a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from placeloom.functions.columns import all_of, names_where, quoted
from placeloom.operators.ordering import keep_first
from placeloom.sources.tables import FACT, Graph
from placeloom.storage.scratch import materialize

CHANGE_KIND = "change_kind"
EDIT_SCHEMA = "s string, p string, o string, changed_at timestamp, change_id bigint, holds boolean"


def real_edits(changes: DataFrame) -> DataFrame:
    """The additions and removals; other kinds of edit do not change facts."""
    return changes.filter("change_kind IN ('add', 'remove')")


def deciding_edits(changes: DataFrame) -> DataFrame:
    """Each edited fact with its last edit, by time and then id, and whether it then ``holds``."""
    edits = real_edits(changes).selectExpr(
        *FACT, "changed_at", "change_id", "change_kind = 'add' AS holds"
    )
    return keep_first(edits, FACT, [desc("changed_at"), desc("change_id")])


def apply_edits(triples: DataFrame, edits: DataFrame) -> DataFrame:
    """The facts that hold after ``deciding_edits``, with the edit's time and id if there is one.

    A removal takes away every copy of a fact. Unedited facts keep their repeats.
    """
    unedited = triples.join(edits.select(*FACT), list(FACT), "left_anti")
    return unedited.unionByName(
        edits.filter("holds").drop("holds"), allowMissingColumns=True
    )


def real_renames(label_changes: DataFrame) -> DataFrame:
    """The settings and removals of labels, each with the ``label`` that it leaves."""
    return label_changes.filter("change_kind IN ('set', 'remove')").selectExpr(
        "id",
        "lang",
        "IF(change_kind = 'set', label, NULL) AS label",
        "changed_at",
        "change_id",
    )


def deciding_renames(label_changes: DataFrame) -> DataFrame:
    """Each edited ``id`` and ``lang`` with the last of its ``real_renames``."""
    latest_first = [desc("changed_at"), desc("change_id")]
    return keep_first(real_renames(label_changes), ["id", "lang"], latest_first)


def apply_renames(labels: DataFrame, renames: DataFrame) -> DataFrame:
    """The labels after ``deciding_renames``. Setting a null or empty label removes it."""
    unedited = labels.join(renames.select("id", "lang"), ["id", "lang"], "left_anti")
    return unedited.unionByName(
        renames.filter("label != ''").select("id", "lang", "label")
    )


def edited_graph(graph: Graph, changes: DataFrame, label_changes: DataFrame) -> Graph:
    """The distinct facts and labels after their edits, which are settled once for all readers.

    One shuffle of each table both applies the edits and drops the repeats. As in ``apply_edits``
    and ``apply_renames``, an edit with a null in its key takes nothing away.
    """
    edits = materialize(deciding_edits(changes).select(*FACT, "holds"))
    binding = edits.filter(col("holds") | all_of(map(isnotnull, FACT)))
    stated = graph.triples.selectExpr(*FACT, "true AS holds").union(binding)
    triples = (
        stated.groupBy(*FACT).agg(bool_and("holds").alias("holds")).filter("holds")
    )

    label = ("id", "lang", "label")
    renames = materialize(deciding_renames(label_changes).select(*label))
    offered = graph.labels.selectExpr(*label, "false AS is_new").union(
        renames.selectExpr(*label, "true")
    )
    replaces = expr("bool_or(is_new AND id IS NOT NULL AND lang IS NOT NULL)")
    judged = offered.withColumn(
        "is_replaced", replaces.over(Window.partitionBy("id", "lang"))
    )
    labels = judged.filter("IF(is_new, label != '', NOT is_replaced)")
    return Graph(triples.select(*FACT), labels.select(*label).distinct())


def graph_as_of(triples: DataFrame, changes: DataFrame, moment: datetime) -> DataFrame:
    """The distinct facts that held just before ``moment``, however late their edits arrived."""
    edits = deciding_edits(changes.filter(col("changed_at") < moment))
    return apply_edits(triples.distinct(), edits).selectExpr(
        *FACT, "change_id AS last_change_id"
    )


def newer_than_stored(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """The incoming rows whose key is new or whose ``version`` exceeds the stored row's.

    The stored table is first cut to the incoming keys, so a small batch never shuffles it.
    """
    rivals = stored.join(incoming.select(*keys), list(keys), "left_semi")
    versions = rivals.select(*keys, struct(*version).alias("_stored"))
    compared = incoming.join(versions, list(keys), "left")
    is_newer = isnull("_stored") | (struct(*version) > col("_stored"))
    return compared.filter(is_newer).select(*map(quoted, incoming.columns))


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows ``added``, ``changed`` or ``removed`` between two tables; null equals null.

    A row has its new values, or the old ones if it was removed.
    """
    values = struct(*[quoted(name) for name in new.columns if name not in keys])
    both = old.select(*keys, values.alias("_old")).join(
        new.select(*keys, values.alias("_new")), list(keys), "full"
    )
    kind = (
        when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .otherwise("changed")
    )
    changed = both.filter("NOT (_old <=> _new)").withColumn(
        "_row", coalesce("_new", "_old")
    )
    return changed.select(*keys, kind.alias(CHANGE_KIND), "_row.*")


def with_changed_columns(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The rows of ``new`` whose key ``old`` has too, with the names of the columns that differ."""
    both = new.join(old.select(key, struct("*").alias("_old")), key)
    differs = {
        name: ~col(quoted(name)).eqNullSafe(col("_old")[name]) for name in new.columns
    }
    return both.select(
        *map(quoted, new.columns), names_where(differs).alias("changed_columns")
    )
