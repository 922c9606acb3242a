"""Queries that build graph indexes once and then serve lookups without a full scan."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placeloom.indexes.entities import EntityStore
from placeloom.indexes.excerpts import IndexedGraph
from placeloom.indexes.names import NameIndex
from placeloom.indexes.points import PointIndex
from placeloom.indexes.terms import EncodedGraph
from placeloom.jobs.export import export_entities, write_export
from placeloom.jobs.search import match_names
from placeloom.plans.presets import CZECHIA
from placeloom.plans.spec import Filters
from placeloom.queries import extraction
from placeloom.queries import sql_parts as sql
from placeloom.queries.settings import RUN_TIME, SEARCH_TERMS
from placeloom.session import run_concurrently
from placeloom.sources.tables import (
    FACT_COLUMNS,
    create_literal_df,
    read_graph,
    read_table,
)
from placeloom.storage.scratch import new_scratch_path

_BOHEMIA_BBOX = (49.0, 13.0, 50.5, 15.5)


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the graph by entity and look up the facts and labels of entities with label edits."""
    store = EntityStore(spark, new_scratch_path(spark, "entities"))
    store.store(read_graph(spark, data_dir))
    return store.describe(read_table(spark, data_dir, "label_changes").select("id"))


LOOKUP_ENTITIES_SQL = """
    SELECT id AS entity_id, coalesce(kind, 'absent') AS row_kind, coalesce(p, '') AS attribute,
           coalesce(o, '') AS content
    FROM (SELECT DISTINCT id FROM label_changes) LEFT JOIN (
        SELECT 'fact' AS kind, s, p, o FROM triples
        UNION SELECT 'label', id, lang, label FROM entity_labels WHERE label <> ''
    ) ON s = id
"""


def match_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index names, apply label edits, and match exported names and search terms to entities."""
    index_dir = new_scratch_path(spark, "names")
    index = NameIndex(spark, index_dir)
    index.store(read_table(spark, data_dir, "entity_labels"))
    index.apply_changes(read_table(spark, data_dir, "label_changes"))
    names_df = read_table(spark, data_dir, "place_records").select("name_local")
    search_terms_df = create_literal_df(
        spark, [(term,) for term in SEARCH_TERMS], "text string"
    )
    return match_names(index, names_df.union(search_terms_df), index_dir).matches


def places_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index coordinates, apply graph edits, and return the points in Bohemia's bounding box."""
    index = PointIndex(spark, new_scratch_path(spark, "points"))
    index.store(read_table(spark, data_dir, "triples"))
    index.apply_changes(read_table(spark, data_dir, "graph_changes"))
    return index.within(_BOHEMIA_BBOX)


PLACES_IN_BOX_SQL = f"""
    SELECT s AS entity_id, o AS raw_value, point.lat AS latitude, point.lon AS longitude
    FROM (SELECT s, o, {sql.point("o")} AS point FROM {sql.edited_graph()} WHERE p = 'P625')
    WHERE latitude BETWEEN 49 AND 50.5 AND longitude BETWEEN 13 AND 15.5
"""


def extract_indexed_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the graph and export Bohemian settlements, reading only the required subgraph."""
    graph = read_graph(spark, data_dir)
    index_dir = new_scratch_path(spark, "index")
    run_concurrently(
        spark,
        lambda: EntityStore(spark, index_dir).store(graph),
        lambda: PointIndex(spark, index_dir).store(graph.triples),
    )
    spec = replace(CZECHIA, filters=Filters(bounding_box=_BOHEMIA_BBOX))
    subgraph = IndexedGraph(spark, index_dir).for_spec(spec)
    return export_entities(
        subgraph, spec, new_scratch_path(spark, "export"), RUN_TIME
    ).records


EXTRACT_INDEXED_BOX_SQL = extraction.settlements_sql(
    "Q213",
    "cs",
    "name_cs name_en settlement_type latitude longitude population elevation_m area_km2"
    " postal_code website founded_year nuts_code",
    levels=[["Q38911"], ["Q548611"], ["Q5153984"]],
    point_filter=f"""{sql.point("f.o")}.lat BETWEEN 49 AND 50.5
        AND {sql.point("f.o")}.lon BETWEEN 13 AND 15.5""",
)


def extract_listed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the graph by entity and export the Czech settlements with pending label edits."""
    index_dir = new_scratch_path(spark, "index")
    EntityStore(spark, index_dir).store(read_graph(spark, data_dir))
    ids_df = read_table(spark, data_dir, "label_changes").select("id")
    records_df = IndexedGraph(spark, index_dir).records_of(CZECHIA, ids_df)
    return write_export(
        records_df, CZECHIA, new_scratch_path(spark, "export"), RUN_TIME
    ).records


EXTRACT_LISTED_ENTITIES_SQL = f"""
    SELECT * FROM ({extraction.EXTRACT_COUNTRY_SQL})
    WHERE entity_id IN (SELECT id FROM label_changes)
"""


def encode_graph_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the graph and then its additions as stable 64-bit ids, and decode both snapshots."""
    store = EncodedGraph(spark, new_scratch_path(spark, "encoded"))
    store.load(read_table(spark, data_dir, "triples"))
    initial_df = store.facts().withColumn("load_no", lit(1))
    store.load(
        read_table(spark, data_dir, "graph_changes").filter("change_kind = 'add'")
    )
    snapshots_df = initial_df.union(store.facts().withColumn("load_no", lit(2)))
    return store.decode(
        snapshots_df.selectExpr(
            "load_no", *FACT_COLUMNS, *[f"{c} AS {c}_id" for c in FACT_COLUMNS]
        )
    )
