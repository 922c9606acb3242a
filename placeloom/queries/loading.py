"""Ingestion and validation queries for dump files, the graph store and legacy CSV exports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from placeloom.jobs.load import export_from_lines, load_dump_lines, load_exports
from placeloom.plans import presets
from placeloom.queries.extraction import settlements_sql
from placeloom.queries.settings import RUN_TIME
from placeloom.sources.export_files import split_files, validate_files
from placeloom.sources.graph_store import (
    graph_to_statements,
    match_patterns,
    write_facts,
)
from placeloom.sources.ntriples import audit_lines
from placeloom.sources.tables import read_table
from placeloom.storage.scratch import new_scratch_path
from placeloom.vocabulary import CITY, COUNTRY, INSTANCE_OF, POPULATION

_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI = rf'<(?:[^\x00-\x20<>"{{}}|^`\\]|{_UCHAR})*>'
_BLANK_NODE = r"_:[\pL0-9_:](?:[\pL0-9_:.-]*[\pL0-9_:-])?"
_LITERAL = rf"""("(?:[^"\\\n\r]|\\[tbnrf"''\\]|{_UCHAR})*")"""
_TRIPLE_LINE = (
    rf"^[ \t]*({_IRI}|{_BLANK_NODE})[ \t]*({_IRI})[ \t]*(?:({_IRI}|{_BLANK_NODE})|{_LITERAL}"
    rf"(?:\^\^{_IRI}|@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*))?)[ \t]*\.[ \t]*(?:#.*)?$"
)
_ENTITY_IRI = r"^<http://kg\.example/entity/(Q[0-9]+)>$"
_PARSED_LINES_SQL = rf"""(
    SELECT *, regexp_extract(t.s, '{_ENTITY_IRI}', 1) AS entity_id,
           regexp_extract(t.p, '^<http://kg\.example/prop/direct/(P[0-9]+)>$', 1) AS property,
           CASE WHEN regexp_full_match(line_text, '[ \t]*(#.*)?') THEN 'skipped'
                WHEN t.s = '' THEN 'malformed'
                WHEN entity_id <> '' AND property <> '' THEN 'fact'
                WHEN entity_id <> '' AND t.p = '<http://vocab.example/rdf-schema#label>'
                     AND t.lang <> '' THEN 'label'
                ELSE 'other' END AS row_kind
    FROM (
        SELECT *, regexp_extract(line_text, '{_TRIPLE_LINE}', ['s', 'p', 'node', 'literal', 'lang']) AS t
        FROM dump_lines
    )
)"""


def ingest_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the N-Triples dump into a graph store and return the stored facts and labels."""
    lines = read_table(spark, data_dir, "dump_lines")
    return graph_to_statements(load_dump_lines(lines, new_scratch_path(spark, "graph")))


INGEST_NTRIPLES_SQL = rf"""
    SELECT DISTINCT row_kind, entity_id, IF(row_kind = 'fact', property, t.lang) AS attribute,
        CASE WHEN regexp_matches(t.node, '{_ENTITY_IRI}') THEN regexp_extract(t.node, '{_ENTITY_IRI}', 1)
             WHEN starts_with(t.node, '_:') THEN t.node
             ELSE coalesce(array_to_string(list_transform(
                 regexp_extract_all((t.node || t.literal)[2:-2], '{_UCHAR}|\\.|[^\\]+'),
                 lambda piece: CASE
                     WHEN piece[1] <> '\' THEN piece
                     WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INTEGER)
                     ELSE translate(piece[2], 'btnfr',
                                    chr(8) || chr(9) || chr(10) || chr(12) || chr(13)) END
             ), ''), '') END AS content
    FROM {_PARSED_LINES_SQL} WHERE row_kind IN ('fact', 'label')
"""


def dump_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump file's lines by kind to detect malformed input."""
    return audit_lines(read_table(spark, data_dir, "dump_lines"))


DUMP_LINE_AUDIT_SQL = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (row_kind = 'fact') AS fact_lines,
           count(*) FILTER (row_kind = 'label') AS label_lines,
           count(*) FILTER (row_kind = 'other') AS other_lines,
           count(*) FILTER (row_kind = 'skipped') AS skipped_lines,
           count(*) FILTER (row_kind = 'malformed') AS malformed_lines,
           min(line_id) FILTER (row_kind = 'malformed') AS first_malformed_id
    FROM {_PARSED_LINES_SQL} GROUP BY file_name
"""


def extract_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Slovakia's CSV export from raw dump lines in a single job."""
    attribute_fields = (
        presets.SETTLEMENT_TYPE,
        presets.COORDINATES,
        presets.POPULATION,
        presets.WEBSITE,
    )
    spec = replace(
        presets.SLOVAKIA,
        fields=(presets.ID, presets.local_name_field("sk"), *attribute_fields),
    )
    lines = read_table(spark, data_dir, "dump_lines")
    return export_from_lines(
        lines, spec, new_scratch_path(spark, "export"), RUN_TIME
    ).records


_SLOVAKIA_SQL = settlements_sql(
    "Q214",
    "sk",
    "name_sk settlement_type latitude longitude population website",
    levels=[["Q192283"], ["Q548611"]],
)
EXTRACT_FROM_DUMP_SQL = f"""
    WITH loaded AS MATERIALIZED ({INGEST_NTRIPLES_SQL}),
    triples(s, p, o) AS (SELECT * EXCLUDE (row_kind) FROM loaded WHERE row_kind = 'fact'),
    entity_labels(id, lang, label) AS (
        SELECT * EXCLUDE (row_kind) FROM loaded WHERE row_kind = 'label')
    {_SLOVAKIA_SQL}
"""


def scan_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph partitioned by property and match three triple patterns against the store."""
    stored_triples = write_facts(
        read_table(spark, data_dir, "triples"), new_scratch_path(spark, "graph")
    )
    patterns = [
        (INSTANCE_OF, CITY),
        (COUNTRY, presets.CZECHIA.country.id),
        (POPULATION, None),
    ]
    return match_patterns(stored_triples, patterns)


SCAN_GRAPH_SQL = """
    SELECT 1 AS pattern_no, * FROM triples WHERE p = 'P31' AND o = 'Q515'
    UNION SELECT 2, * FROM triples WHERE p = 'P17' AND o = 'Q213'
    UNION SELECT 3, * FROM triples WHERE p = 'P1082'
"""


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy CSV exports with differing schemas into a single typed table."""
    columns = [
        "entity_id",
        "name_local",
        "latitude",
        "longitude",
        "population",
        "postal_code",
        "admin_level_1",
        "export_date",
    ]
    files = read_table(spark, data_dir, "export_files")
    return load_exports(
        split_files(files), new_scratch_path(spark, "old-exports"), columns
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check legacy CSV exports for header, id, type and encoding errors."""
    files = read_table(spark, data_dir, "export_files")
    return validate_files(split_files(files)).drop("file_name")
