"""Queries that export from the graph to published files and the archive."""

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placeloom.errors import EmptyExportError
from placeloom.jobs import archive as jobs
from placeloom.jobs.timeline import Timeline
from placeloom.operators.records import EXPORT_DATE, order_columns
from placeloom.plans import presets
from placeloom.queries import sql_parts as sql
from placeloom.queries.extraction import EXTRACT_COUNTRY_SQL
from placeloom.queries.settings import RUN_TIME, read_history
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# The Czechia preset with the ISO code used in the archived exports.
_SPEC = replace(
    presets.CZECHIA, country=replace(presets.CZECHIA.country, iso_code="XA")
)
_FORMATS = ("csv", "csv.gz", "json", "parquet", "geojson")
_WEEKLY_EXPORT_DATES = [date(2025, 6, 3) + timedelta(weeks=week) for week in range(5)]


def extract_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Czechia from the graph in five formats, archive the run, and read all outputs back."""
    graph = read_graph(spark, data_dir)
    previous_records = read_table(spark, data_dir, "place_records")
    output_dir = new_scratch_path(spark, "release")
    archive = jobs.ExportArchive(spark, output_dir)
    archive.add(previous_records)
    try:
        published = jobs.extract_and_publish(
            graph, _SPEC, _FORMATS, output_dir, archive, RUN_TIME
        )
        published["geojson"] = published["geojson"].withColumn(
            EXPORT_DATE, lit(RUN_TIME.date())
        )
    except EmptyExportError as error:
        log.error("nothing was published: %s", error)
        published = {}
    outputs = archive.read().withColumn("output_kind", lit("archive"))
    for output_format, records in published.items():
        tagged_records = records.withColumn("output_kind", lit(output_format))
        outputs = outputs.unionByName(tagged_records, allowMissingColumns=True)
    return outputs.select("output_kind", *previous_records.columns)


def _export_sql(day: date) -> str:
    return f"""
        SELECT * EXCLUDE (export_date) RENAME (name_cs AS name_local),
               'XA' AS iso_code, DATE '{day}' AS export_date
        FROM ({EXTRACT_COUNTRY_SQL})"""


EXTRACT_AND_PUBLISH_SQL = f"""
    WITH run AS MATERIALIZED ({_export_sql(RUN_TIME.date())})
    SELECT unnest(['csv', 'csv.gz', 'json', 'parquet', 'archive']) AS output_kind, * FROM run
    UNION ALL BY NAME
    SELECT 'archive' AS output_kind, *
    FROM place_records ANTI JOIN run USING (iso_code, export_date)
    UNION ALL BY NAME
    SELECT 'geojson' AS output_kind, entity_id, iso_code, export_date, name_local, settlement_type,
           population, IF(on_earth, latitude, NULL) AS latitude,
           IF(on_earth, longitude, NULL) AS longitude
    FROM (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_earth FROM run)
"""


def backfill_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an archive with five weekly exports of Czechia from the fact and label edits."""
    archive = jobs.ExportArchive(spark, new_scratch_path(spark, "archive"))
    jobs.backfill(read_history(spark, data_dir), _SPEC, _WEEKLY_EXPORT_DATES, archive)
    return archive.read()


def _historical_export_sql(day: date) -> str:
    cutoff_filter = f"changed_at < TIMESTAMPTZ '{day} 00:00:00+00'"
    return f"""(
        WITH edited AS MATERIALIZED (SELECT s, p, o FROM {sql.edited_graph(cutoff_filter)}),
        renamed AS MATERIALIZED {sql.edited_labels(cutoff_filter)}
        FROM (WITH triples AS (FROM edited), entity_labels AS (FROM renamed) {_export_sql(day)})
    )"""


BACKFILL_EXPORTS_SQL = " UNION ALL ".join(
    map(_historical_export_sql, _WEEKLY_EXPORT_DATES)
)


def extract_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each version of Czechia's records with its validity period, from fact and label edits."""
    timeline = Timeline(spark, new_scratch_path(spark, "timeline"))
    timeline.build(read_history(spark, data_dir), presets.CZECHIA)
    return order_columns(timeline.read(), ["entity_id"])
