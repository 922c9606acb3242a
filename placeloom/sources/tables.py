"""Schemas and readers for the library's Parquet tables."""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from placeloom.storage.files import join_path, exists

SCHEMAS = {
    "triples": "s string, p string, o string",
    "entity_labels": "id string, lang string, label string",
    "graph_changes": """
        change_id bigint, changed_at timestamp, received_at timestamp, change_kind string,
        s string, p string, o string""",
    "dump_lines": "line_id bigint, file_name string, line_text string",
    "query_responses": """
        response_id bigint, run_id bigint, region_id string, attempt int, http_status int,
        fetched_at timestamp, body_text string""",
    "place_records": """
        entity_id string, name_local string, name_en string, settlement_type string,
        latitude double, longitude double, population bigint, elevation_m double,
        area_km2 double, postal_code string, website string, founded_year int, nuts_code string,
        admin_level_1 string, admin_level_2 string, admin_level_3 string,
        iso_code string, export_date date""",
    "export_files": """
        file_id bigint, file_name string, cell_separator string, null_text string,
        csv_text string""",
    "extract_specs": """
        spec_name string, country_id string, lang string, root_types array<string>,
        include_types array<string>, exclude_historical boolean, min_population bigint,
        max_population bigint, bounding_box array<double>, batch_level int,
        admin_levels array<struct<level_no: int, property: string, classes: array<string>>>,
        data_fields array<struct<
            field_name: string, property: string, data_type: string, required: boolean>>""",
    "label_changes": """
        change_id bigint, changed_at timestamp, received_at timestamp, change_kind string,
        id string, lang string, label string""",
    "quantity_statements": """
        statement_id bigint, s string, p string, amount string, unit_id string,
        statement_rank string, as_of date""",
    "measure_units": "unit_id string, unit_name string, dimension string, si_factor double",
}

# A response too large for one row is split into several, identified by this column. It is null or
# absent for unsplit responses. See ``sources.document_parts``.
BODY_PART = "body_part"
BODY_PART_TYPE = "struct<number: int, bindings_before: int, elements: string>"

# Columns of ``place_records`` derived from a place's own facts, in schema order.
FIELD_COLUMNS = (
    "entity_id",
    "name_local",
    "name_en",
    "settlement_type",
    "latitude",
    "longitude",
    "population",
    "elevation_m",
    "area_km2",
    "postal_code",
    "website",
    "founded_year",
    "nuts_code",
)
RECORD_COLUMNS = (*FIELD_COLUMNS, "admin_level_1", "admin_level_2", "admin_level_3")
EXPORT_KEY = ("iso_code", "export_date")
PLACE_KEY = ("iso_code", "entity_id")
FACT_COLUMNS = ("s", "p", "o")


class Graph(NamedTuple):
    """A knowledge graph of triples ``(s, p, o)`` and labels ``(id, lang, label)``. May contain duplicates."""

    triples: DataFrame
    labels: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return join_path(data_dir, f"{name}.parquet")


def stored_schema(name: str) -> str:
    """Return a table's DDL schema, including columns written only by the library's own loaders."""
    extra_columns = (
        f", {BODY_PART} {BODY_PART_TYPE}" if name == "query_responses" else ""
    )
    return SCHEMAS[name] + extra_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring one from the Parquet footers."""
    schema = StructType.fromDDL(stored_schema(name))
    # Restore the declared column order, since Spark puts partition columns last.
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .selectExpr(*schema.names)
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist."""
    if not exists(spark, table_path(data_dir, name)):
        return create_literal_df(spark, [], stored_schema(name))
    return read_table(spark, data_dir, name)


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the triples and labels from a data directory."""
    return Graph(
        *(read_table(spark, data_dir, name) for name in ("triples", "entity_labels"))
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Build a DataFrame from a few config rows. Unlike ``createDataFrame``, needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    parsed = from_json(lit(json.dumps(records)), ArrayType(struct))
    return (
        spark.range(1, numPartitions=1)
        .filter(lit(bool(records)))
        .select(inline(parsed))
    )
