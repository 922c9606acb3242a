"""Queries that track changes between a country's exports and between versions of the graph."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.analysis import history
from placeloom.jobs.compare import derive_edits
from placeloom.jobs.refresh import MaintainedExport
from placeloom.jobs.register import SettlementRegister
from placeloom.operators import changes
from placeloom.operators.joins import prefilter
from placeloom.operators.records import EXPORT_DATE, present
from placeloom.plans import presets
from placeloom.queries import sql_parts as sql
from placeloom.queries.extraction import EXTRACT_COUNTRY_SQL, settlements_sql
from placeloom.queries.settings import RUN_TIME, read_history
from placeloom.session import run_concurrently
from placeloom.sinks.tables import write_table
from placeloom.sources.graph_store import write_facts, write_labels
from placeloom.sources.tables import RECORD_COLUMNS, read_graph, read_table
from placeloom.storage.scratch import new_scratch_path
from placeloom.storage.sizing import measure

_CALENDAR_SQL = """(
    SELECT *, lag(export_date) OVER dates AS previous_date,
           lead(export_date) OVER dates AS next_date, row_number() OVER dates AS export_no
    FROM (SELECT DISTINCT iso_code, export_date FROM place_records)
    WINDOW dates AS (PARTITION BY iso_code ORDER BY export_date)
)"""


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_records")


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each country's consecutive exports and write the result to a table."""
    differences = history.diff_exports(_read_exports(spark, data_dir))
    return write_table(
        differences, new_scratch_path(spark, "differences"), [EXPORT_DATE]
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"IF({sql.present(name, 'a')} IS DISTINCT FROM {sql.present(name, 'b')}, '{name}', NULL)"
    for name in RECORD_COLUMNS
)
EXPORT_DIFF_SQL = f"""
    SELECT iso_code, day AS export_date, entity_id, since AS previous_date,
           CASE WHEN a.entity_id IS NULL THEN 'added' WHEN b.entity_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           IF(change_kind = 'changed', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns
    FROM (
        SELECT *, next_date AS day, export_date AS since
        FROM place_records JOIN {_CALENDAR_SQL} USING (iso_code, export_date) WHERE day IS NOT NULL
    ) a FULL JOIN (
        SELECT *, export_date AS day, previous_date AS since
        FROM place_records JOIN {_CALENDAR_SQL} USING (iso_code, export_date)
        WHERE since IS NOT NULL
    ) b USING (iso_code, entity_id, day, since)
    WHERE changed_columns IS DISTINCT FROM ''
"""


def export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into a single settlement table in date order."""
    register = SettlementRegister(spark, new_scratch_path(spark, "register"))
    register.merge(_read_exports(spark, data_dir))
    return register.read()


EXPORT_UPSERT_SQL = f"""
    SELECT iso_code, {", ".join(RECORD_COLUMNS)},
           min(export_date) OVER place AS first_seen, export_date AS last_seen,
           max(IF(differs, export_date, NULL)) OVER place AS last_changed,
           export_date = max(export_date) OVER (PARTITION BY iso_code) AS is_active
    FROM (
        SELECT *, state IS DISTINCT FROM
                  lag(state) OVER (PARTITION BY iso_code, entity_id ORDER BY export_date) AS differs
        FROM (
            SELECT *, ({", ".join(map(sql.present, RECORD_COLUMNS))}) AS state FROM place_records
        )
    )
    WINDOW place AS (PARTITION BY iso_code, entity_id)
    QUALIFY export_date = max(export_date) OVER place
"""


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each settlement's name, population and district."""
    exports = _read_exports(spark, data_dir)
    normalized = exports.withColumn("admin_level_2", present(exports, "admin_level_2"))
    return history.record_history(
        normalized, ["name_local", "population", "admin_level_2"]
    )


RECORD_HISTORY_SQL = f"""
    SELECT iso_code, entity_id, min(export_date) AS valid_from,
           last(next_date ORDER BY export_date) AS valid_to,
           name_local, population, district AS admin_level_2
    FROM (
        SELECT *, nullif(admin_level_2, '') AS district,
               export_no - row_number() OVER (
                   PARTITION BY iso_code, entity_id, name_local, population, district
                   ORDER BY export_date) AS island
        FROM place_records JOIN {_CALENDAR_SQL} USING (iso_code, export_date)
    )
    GROUP BY iso_code, entity_id, name_local, population, district, island
"""


def graph_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the graph as of 2025-06-15 so an extraction can be reproduced."""
    triples, edits = (
        read_table(spark, data_dir, name) for name in ("triples", "graph_changes")
    )
    return changes.graph_as_of(triples, edits, datetime(2025, 6, 15, tzinfo=UTC))


GRAPH_AS_OF_SQL = f"""
    SELECT s, p, o, change_id AS last_change_id
    FROM {sql.edited_graph("changed_at < TIMESTAMPTZ '2025-06-15 00:00:00+00'")}
"""


def refresh_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Czechia's export, refresh it with a batch of graph edits, and return the changed rows."""
    attribute_fields = (
        presets.local_name_field("cs"),
        presets.SETTLEMENT_TYPE,
        presets.COORDINATES,
        presets.POPULATION,
    )
    levels = presets.CZECHIA.levels[:2]
    spec = replace(
        presets.CZECHIA, fields=(presets.ID, *attribute_fields), levels=levels
    )
    graph = read_graph(spark, data_dir)
    edits = read_table(spark, data_dir, "graph_changes")
    export = MaintainedExport(spark, spec, new_scratch_path(spark, "export"))
    export.create(graph)
    changed_records = export.apply_changes(graph, edits)
    return changed_records.select("entity_id", changes.CHANGE_KIND, *spec.columns[1:])


_REFRESHED_SQL = settlements_sql(
    "Q213",
    "cs",
    "name_cs settlement_type latitude longitude population",
    levels=[["Q38911"], ["Q548611"]],
)
REFRESH_EXTRACT_SQL = f"""
    WITH earlier AS MATERIALIZED ({_REFRESHED_SQL}),
    edited AS MATERIALIZED (SELECT s, p, o FROM {sql.edited_graph()}),
    later AS MATERIALIZED (WITH triples AS (FROM edited) {_REFRESHED_SQL})
    SELECT entity_id, IF(entity_id IN (SELECT entity_id FROM earlier), 'changed', 'added')
               AS change_kind,
           * EXCLUDE (entity_id, export_date)
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT entity_id, 'removed', * EXCLUDE (entity_id, export_date)
    FROM earlier WHERE entity_id NOT IN (SELECT entity_id FROM later)
"""

_NAME_COLUMNS = (
    "name_cs",
    "name_en",
    "settlement_type",
    *[level.column for level in presets.CZECHIA.levels],
)


def refresh_after_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Czechia's export, refresh it with label edits, and return the changed names."""
    graph = read_graph(spark, data_dir)
    label_changes = read_table(spark, data_dir, "label_changes")
    export = MaintainedExport(spark, presets.CZECHIA, new_scratch_path(spark, "export"))
    export.create(graph)
    previous_records = export.read()
    changed_records = export.apply_changes(graph, label_changes=label_changes).select(
        "entity_id", *_NAME_COLUMNS
    )
    return changes.with_changed_columns(previous_records, changed_records, "entity_id")


_CHANGED_NAME_COLUMNS_SQL = ", ".join(
    f"IF(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in _NAME_COLUMNS
)
REFRESH_AFTER_RENAMES_SQL = f"""
    WITH a AS MATERIALIZED ({EXTRACT_COUNTRY_SQL}),
    renamed AS MATERIALIZED {sql.edited_labels()},
    b AS MATERIALIZED (WITH entity_labels AS (FROM renamed) {EXTRACT_COUNTRY_SQL})
    SELECT entity_id, {", ".join(f"b.{name}" for name in _NAME_COLUMNS)},
           concat_ws(',', {_CHANGED_NAME_COLUMNS_SQL}) AS changed_columns
    FROM a JOIN b USING (entity_id) WHERE changed_columns <> ''
"""


def derive_graph_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edited graph, then derive fact and label edits by diffing it against the original."""
    graph_history = read_history(spark, data_dir)
    output_dir = new_scratch_path(spark, "later-graph")
    updated_graph = changes.apply_graph_edits(
        graph_history.graph, graph_history.changes, graph_history.label_changes
    )
    run_concurrently(
        spark,
        lambda: write_facts(updated_graph.triples, output_dir),
        lambda: write_labels(updated_graph.labels, output_dir),
    )
    edits = derive_edits(
        graph_history.graph, read_graph(spark, output_dir), RUN_TIME, output_dir
    )
    removed_label_ids = measure(
        edits.label_changes.filter("label IS NULL").select("id")
    )
    candidate_labels = prefilter(
        graph_history.graph.labels.filter("label != ''"), "id", removed_label_ids
    )
    old_labels = candidate_labels.groupBy("id", "lang").agg(
        F.min("label").alias("old_label")
    )
    label_changes = edits.label_changes.join(old_labels, ["id", "lang"], "left")
    return (
        edits.changes.selectExpr("'fact'", "s", "p", "o", "change_kind")
        .union(
            label_changes.selectExpr(
                "'label'", "id", "lang", "nvl(label, old_label)", "change_kind"
            )
        )
        .toDF("row_kind", "entity_id", "attribute", "content", "change_kind")
    )


DERIVE_GRAPH_EDITS_SQL = f"""
    WITH edited AS MATERIALIZED (SELECT s, p, o FROM {sql.edited_graph()})
    SELECT 'fact' AS row_kind, s AS entity_id, p AS attribute, o AS content, 'add' AS change_kind
    FROM (FROM edited EXCEPT FROM triples)
    UNION ALL SELECT 'fact', *, 'remove' FROM (FROM triples EXCEPT FROM edited)
    UNION ALL
    SELECT 'label', id, lang, coalesce(b.label, a.label), IF(b.label IS NULL, 'remove', 'set')
    FROM (SELECT DISTINCT * FROM entity_labels WHERE label <> '') a
    FULL JOIN (SELECT DISTINCT * FROM {sql.edited_labels()} WHERE label <> '') b USING (id, lang)
    WHERE a.label IS DISTINCT FROM b.label
"""
