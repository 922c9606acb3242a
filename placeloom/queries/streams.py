"""Streaming queries that each backfill from an archived table and stop once it is consumed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from placeloom.plans import presets
from placeloom.queries import sql_parts as sql
from placeloom.queries.extraction import EXTRACT_CITIES_FLAT_SQL
from placeloom.queries.loading import INGEST_NTRIPLES_SQL
from placeloom.queries.responses import CANDIDATES_SQL, binding_value_sql
from placeloom.queries.settings import RECORD_SPEC
from placeloom.sources.graph_store import graph_to_statements
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage.scratch import new_scratch_path
from placeloom.streaming.activity import EditActivity
from placeloom.streaming.dumps import IncrementalGraphStore
from placeloom.streaming.edits import LiveGraph
from placeloom.streaming.exports import LiveExport
from placeloom.streaming.membership import UnitMembership
from placeloom.streaming.responses import LatestRecords
from placeloom.streaming.runner import replay_table


def _read_edit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "graph_changes", ["received_at", "change_id"])


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of late, duplicate and out-of-order edits to a stored graph."""
    graph = LiveGraph(spark, new_scratch_path(spark, "live-graph"))
    triples_df = read_table(spark, data_dir, "triples")
    graph.follow(triples_df, _read_edit_stream(spark, data_dir)).awaitTermination()
    return graph.read()


STREAM_APPLY_CHANGES_SQL = f"""
    SELECT s, p, o, changed_at AS last_changed_at FROM {sql.edited_graph()}
"""


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the export of British cities and towns from a stream of graph edits."""
    spec, _ = presets.BRITISH_TOWNS.narrowed(["name", "coordinates", "population"])
    export = LiveExport(
        read_graph(spark, data_dir), spec, new_scratch_path(spark, "live-export")
    )
    export.follow(_read_edit_stream(spark, data_dir)).awaitTermination()
    return export.read()


STREAM_EXTRACT_SQL = f"""
    WITH edited AS MATERIALIZED (SELECT s, p, o FROM {sql.edited_graph()})
    SELECT entity_id, name_en, latitude, longitude, population
    FROM (WITH triples AS (FROM edited) {EXTRACT_CITIES_FLAT_SQL})
"""


def stream_unit_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each entity's administrative units, recomputing only subtrees affected by edits."""
    membership = UnitMembership(
        spark, presets.CZECHIA.levels, new_scratch_path(spark, "membership")
    )
    triples_df = read_table(spark, data_dir, "triples")
    membership.follow(triples_df, _read_edit_stream(spark, data_dir)).awaitTermination()
    return membership.read()


STREAM_UNIT_MEMBERSHIP_SQL = f"""
    WITH edited AS MATERIALIZED (SELECT s, p, o FROM {sql.edited_graph()})
    FROM (
        WITH triples AS (FROM edited)
        SELECT node AS entity_id, level_no, top AS unit_id, hops
        FROM {sql.below("P131", sql.entities_with("P31", "Q38911", "Q548611", "Q5153984"))}
        JOIN triples ON s = top AND p = 'P31' JOIN {sql.CZECH_LEVELS} ON class_id = o
    )
"""


def stream_normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize a stream of responses, keeping each entity's latest valid record across runs."""
    required_spec = RECORD_SPEC.required_only()
    spec = replace(
        required_spec,
        fields=(*required_spec.fields, presets.POPULATION, presets.WEBSITE),
    )
    latest_records = LatestRecords(spark, spec, new_scratch_path(spark, "freshest"))
    response_stream = replay_table(spark, data_dir, "query_responses", ["response_id"])
    latest_records.follow(response_stream).awaitTermination()
    return latest_records.read().drop("settlement_type")


STREAM_NORMALIZE_RESPONSES_SQL = f"""
    SELECT entity_id, name_local, latitude, longitude,
           {sql.integer(binding_value_sql("population"))} AS population,
           {sql.url(binding_value_sql("website"))} AS website, response_id, fetched_at
    FROM {CANDIDATES_SQL} WHERE failed_columns = ''
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY fetched_at DESC, response_id DESC, binding_no) = 1
"""


def stream_ingest_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump files incrementally, deduplicate facts, and count the stored statements."""
    store = IncrementalGraphStore(spark, new_scratch_path(spark, "graph"))
    line_stream = replay_table(spark, data_dir, "dump_lines", ["file_name", "line_id"])
    store.follow(line_stream).awaitTermination()
    return (
        graph_to_statements(store.read())
        .groupBy("row_kind", "attribute")
        .agg(
            count("*").alias("row_count"),
            count_distinct("entity_id").alias("entity_count"),
        )
    )


STREAM_INGEST_DUMP_SQL = f"""
    SELECT row_kind, attribute, count(*) AS row_count, count(DISTINCT entity_id) AS entity_count
    FROM ({INGEST_NTRIPLES_SQL}) GROUP BY row_kind, attribute
"""


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per country in hourly windows to identify stale exports."""
    activity = EditActivity(
        read_table(spark, data_dir, "triples"), new_scratch_path(spark, "activity")
    )
    activity.follow(_read_edit_stream(spark, data_dir)).awaitTermination()
    return activity.read()


STREAM_CHANGE_COUNTS_SQL = """
    SELECT coalesce(c.o, 'unknown') AS country_id,
           to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER (change_kind = 'add') AS add_count,
           count(*) FILTER (change_kind = 'remove') AS remove_count,
           count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_count
    FROM (SELECT DISTINCT * FROM graph_changes WHERE change_kind IN ('add', 'remove'))
    LEFT JOIN (SELECT DISTINCT s, o FROM triples WHERE p = 'P17') c USING (s)
    GROUP BY ALL
"""
