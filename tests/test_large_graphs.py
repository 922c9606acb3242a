"""Tests for shuffle volume and task size when a country's IDs are too large to broadcast."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from placeloom.analysis.graph_audit import validate_proposed_links
from placeloom.indexes.entities import EntityStore
from placeloom.indexes.excerpts import IndexedGraph
from placeloom.indexes.links import LinkedFacts
from placeloom.indexes.names import NameIndex
from placeloom.indexes.terms import EncodedGraph
from placeloom.jobs.archive import ExportArchive, backfill, place_records
from placeloom.jobs.quantities import export_with_units
from placeloom.jobs.refresh import MaintainedExport
from placeloom.operators.changes import apply_graph_edits
from placeloom.plans.extraction import extract
from placeloom.plans.hierarchy import regions
from placeloom.plans.presets import CZECHIA
from placeloom.plans.timeline import GraphHistory, build_record_versions
from placeloom.sources.tables import Graph
from placeloom.storage import sizing
from placeloom.storage.scratch import materialize
from placeloom.storage.sorted_files import LookupKeys, sorted_files, write_sorted
from placeloom.streaming.membership import UnitMembership
from tests.helpers import RUN_TIME, assert_rows, frame, collect_rows, session_settings
from tests.work import work_of

TOWN_COUNT = 2000
# Each town has four facts and twenty postal codes.
FACT_COUNT = 24 * TOWN_COUNT
ROWS_PER_TASK = 3000
MAX_TASK_ROWS = 3 * ROWS_PER_TASK
JUNE_TIMESTAMP_SQL = "TIMESTAMP '2025-06-10 12:00:00'"


@pytest.fixture(autouse=True)
def little_room(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        yield


@pytest.fixture
def long_scans(spark) -> Iterator[None]:
    """Pack many files into one scan task, as Spark does when files far outnumber cores."""
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def towns(spark) -> Graph:
    ids_df = spark.range(TOWN_COUNT, numPartitions=2).selectExpr("'T' || id AS s")
    facts_expr = "stack(4, 'P17', 'Q213', 'P31', 'Q515', 'P131', 'R', 'P625', 'Point(14 50)') AS (p, o)"
    postal_codes_df = ids_df.selectExpr("s", "explode(sequence(10, 29)) AS code")
    triples_df = ids_df.selectExpr("s", facts_expr).union(
        postal_codes_df.selectExpr("s", "'P281'", "string(code)")
    )
    region_df = frame(spark, [("R", "P31", "Q38911")], "triples")
    labels_df = ids_df.selectExpr("s AS id", "'cs' AS lang", "'Obec ' || s AS label")
    return Graph(materialize(triples_df.union(region_df)), materialize(labels_df))


def make_population_edits(spark, town_count: int) -> DataFrame:
    """Return edits that add a population of 7 to the first `town_count` towns."""
    edit_exprs = (
        "id",
        JUNE_TIMESTAMP_SQL,
        JUNE_TIMESTAMP_SQL,
        "'add'",
        "'T' || id",
        "'P1082'",
        "'7'",
    )
    return frame(spark, [], "graph_changes").union(
        spark.range(town_count).selectExpr(*edit_exprs)
    )


def test_record_versioning_shuffles_each_fact_about_twice(spark, towns):
    history = GraphHistory(
        towns, make_population_edits(spark, 10), frame(spark, [], "label_changes")
    )
    with work_of(spark) as metrics:
        rows = collect_rows(
            build_record_versions(history, CZECHIA).select("version_no", "population")
        )
    assert sorted(rows, key=str) == [(1, None)] * TOWN_COUNT + [(2, 7)] * 10
    assert metrics.rows_shuffled < 2.5 * FACT_COUNT
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_linked_facts_creation_has_bounded_task_size(spark, towns, tmp_path):
    store = LinkedFacts(spark, str(tmp_path), ["P281"])
    with work_of(spark) as metrics:
        store.create(towns.triples, "initial")
    assert (
        store.to(LookupKeys(frame(spark, [("10",)], "o string")), ["P281"]).count()
        == TOWN_COUNT
    )
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_link_validation_skips_nodes_that_cannot_be_on_a_path(spark, towns):
    proposed_df = frame(spark, [("T1", "P131", "R"), ("R", "P131", "T2")], "triples")
    with work_of(spark) as metrics:
        rows = collect_rows(
            validate_proposed_links(towns.triples, proposed_df, ["P131"])
        )
    assert sorted(rows) == [
        ("P131", "R", "T2", False, True),
        ("P131", "T1", "R", True, False),
    ]
    assert metrics.rows_shuffled + metrics.rows_written < 2 * TOWN_COUNT


def test_backfill_does_not_shuffle_daily_snapshots(spark, towns, tmp_path):
    history = GraphHistory(
        towns, make_population_edits(spark, 10), frame(spark, [], "label_changes")
    )
    days = [date(2025, 6, day) for day in range(1, 13)]
    archive = ExportArchive(spark, str(tmp_path))
    with work_of(spark) as metrics:
        assert backfill(history, CZECHIA, days, archive) == dict.fromkeys(
            days, TOWN_COUNT
        )
    assert archive.read().filter("population = 7").count() == 2 * 10
    assert metrics.rows_shuffled < 2.5 * FACT_COUNT


def test_dictionary_encoding_has_bounded_task_size_with_hot_key(spark, towns, tmp_path):
    triples_df = towns.triples.selectExpr("s", "p || o AS p", "'hot' AS o")
    store = EncodedGraph(spark, str(tmp_path))
    with work_of(spark) as metrics:
        store.load(triples_df)
        decoded_rows = collect_rows(store.decode(store.facts()))
    assert sorted(decoded_rows) == sorted(collect_rows(triples_df))
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_incremental_refresh_shuffles_mainly_edited_entities(spark, towns, tmp_path):
    export = MaintainedExport(spark, CZECHIA, str(tmp_path))
    export.create(towns)
    with work_of(spark) as metrics:
        changed_df = export.apply_changes(towns, make_population_edits(spark, 900))
    assert_rows(
        changed_df.select("entity_id", "population"), [(f"T{n}", 7) for n in range(900)]
    )
    assert metrics.rows_shuffled < FACT_COUNT


def test_entity_store_write_has_bounded_task_size(spark, towns, tmp_path):
    store = EntityStore(spark, str(tmp_path))
    with work_of(spark) as metrics:
        store.store(towns)
    assert (
        store.describe(frame(spark, [("T1",), ("none",)], "id string")).count()
        == 24 + 1 + 1
    )
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_bulk_entity_lookup_has_bounded_task_size(spark, towns, tmp_path):
    store = EntityStore(spark, str(tmp_path))
    store.store(towns)
    with work_of(spark) as metrics:
        rows = collect_rows(
            store.facts.lookup(
                LookupKeys(towns.labels.select("id").filter("id < 'T5'"))
            )
        )
    assert sorted(rows) == sorted(
        row for row in collect_rows(towns.triples) if "T" < row[0] < "T5"
    )
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_indexing_and_extraction_by_id_have_bounded_task_size(spark, towns, tmp_path):
    ids_df = frame(spark, [("T1",), ("T999",), ("R",)], "id string")
    with work_of(spark) as metrics:
        EntityStore(spark, str(tmp_path)).store(towns)
        records_df = IndexedGraph(spark, str(tmp_path)).records_of(CZECHIA, ids_df)
        assert_rows(
            records_df.select("entity_id", "postal_code"),
            [("T1", "10"), ("T999", "10")],
        )
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_name_matches_are_not_shuffled(spark, tmp_path):
    words = [f"w{n}x" for n in range(30)]
    labels_df = spark.range(200).selectExpr("'T' || id AS id", "'cs' AS lang")
    index = NameIndex(spark, str(tmp_path))
    index.store(labels_df.selectExpr("*", f"'{' '.join(words)}' AS label"))
    names_df = frame(
        spark, [(f"{a} {b}",) for a in words for b in words], "name string"
    )
    with work_of(spark) as metrics:
        matches_df = materialize(index.search(names_df))
    assert_rows(matches_df.groupBy("match_kind").count(), [("words", 200 * 900)])
    assert metrics.rows_shuffled < 200 * 900 / 4


def test_renames_shuffle_mainly_renamed_entities(spark, towns, tmp_path):
    export = MaintainedExport(spark, CZECHIA, str(tmp_path))
    export.create(towns)
    edit_exprs = (
        "id",
        JUNE_TIMESTAMP_SQL,
        JUNE_TIMESTAMP_SQL,
        "'set'",
        "'T' || id",
        "'cs'",
        "'Ves'",
    )
    renames_df = frame(spark, [], "label_changes").union(
        spark.range(900).selectExpr(*edit_exprs)
    )
    with work_of(spark) as metrics:
        changed_df = export.apply_changes(towns, label_changes=renames_df)
    assert_rows(
        changed_df.select("entity_id", "name_cs"),
        [(f"T{n}", "Ves") for n in range(900)],
    )
    assert metrics.rows_shuffled < FACT_COUNT


def test_extraction_has_bounded_task_size_with_skewed_entity(spark, towns):
    skewed_facts_df = spark.range(5, 20_000).selectExpr("'T0'", "'P1082'", "string(id)")
    graph = towns._replace(triples=towns.triples.union(skewed_facts_df))
    with work_of(spark) as metrics:
        records = extract(graph, CZECHIA, RUN_TIME).collect()
    expected_populations = {f"T{n}": None for n in range(TOWN_COUNT)} | {"T0": 5}
    assert sorted((row.entity_id, row.population) for row in records) == sorted(
        expected_populations.items()
    )
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_building_archive_records_has_bounded_task_size(spark, towns):
    with work_of(spark) as metrics:
        records_df = place_records(towns, CZECHIA, RUN_TIME).frame
    assert_rows(
        records_df.groupBy("postal_code", "admin_level_1").count(),
        [("10", "R", TOWN_COUNT)],
    )
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_large_country_extraction_does_not_shuffle_other_countries(spark, towns):
    other_country_df = towns.triples.selectExpr(
        "'X' || s", "p", "IF(p = 'P17', 'Q183', o)"
    )
    graph = towns._replace(triples=towns.triples.union(other_country_df))
    with work_of(spark) as metrics:
        rows = collect_rows(
            extract(graph, CZECHIA, RUN_TIME).select("entity_id", "postal_code")
        )
    assert sorted(rows) == sorted((f"T{n}", "10") for n in range(TOWN_COUNT))
    assert metrics.rows_shuffled < 1.6 * FACT_COUNT
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_export_with_units_has_bounded_task_size(spark, towns, tmp_path):
    tables = [
        frame(spark, [], name) for name in ("quantity_statements", "measure_units")
    ]
    with work_of(spark) as metrics:
        export = export_with_units(towns, CZECHIA, *tables, str(tmp_path), RUN_TIME)
    assert export.row_count == TOWN_COUNT
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_graph_edits_and_deduplication_share_one_shuffle(spark, towns):
    duplicated_graph = Graph(*(df.union(df) for df in towns))
    edited_graph = apply_graph_edits(
        duplicated_graph,
        make_population_edits(spark, TOWN_COUNT),
        frame(spark, [], "label_changes"),
    )
    with work_of(spark) as metrics:
        assert (
            materialize(edited_graph.triples.distinct()).count()
            == FACT_COUNT + 1 + TOWN_COUNT
        )
    assert metrics.rows_shuffled < 2.5 * FACT_COUNT
    assert [df.count() for df in edited_graph] == [
        FACT_COUNT + 1 + TOWN_COUNT,
        TOWN_COUNT,
    ]


def test_sorted_files_lists_key_range_per_file_with_null_keys(spark, towns, tmp_path):
    df = towns.triples.selectExpr(
        "IF(s < 'T15', NULL, s) AS key", "s || p || o AS value"
    )
    write_sorted(df, ["key", "value"], f"{tmp_path}/files", FACT_COUNT + 1)
    files = sorted_files(spark, f"{tmp_path}/files")
    by_file = spark.read.parquet(f"{tmp_path}/files").groupBy("_metadata.file_name")
    file_stats_df = by_file.agg(F.min("key"), F.max("key"), count("*"))
    assert_rows(
        file_stats_df, [(path.rsplit("/", 1)[1], *stats) for path, *stats in files]
    )


def test_entity_store_write_does_not_sort_files_again(
    spark, towns, tmp_path, long_scans
):
    store = EntityStore(spark, str(tmp_path))
    with work_of(spark) as metrics:
        store.store(towns)
    assert store.facts.stored_rows() == FACT_COUNT + 1
    assert (
        store.describe(frame(spark, [("R",), ("T999",)], "id string")).count()
        == 1 + 24 + 1
    )
    assert metrics.largest_sorted_scan < MAX_TASK_ROWS


def test_subgraph_is_partitioned_by_property_without_sorting(
    spark, towns, tmp_path, long_scans
):
    EntityStore(spark, str(tmp_path)).store(towns)
    with work_of(spark) as metrics:
        subgraph = IndexedGraph(spark, str(tmp_path)).excerpt(
            CZECHIA, LookupKeys(towns.labels[["id"]])
        )
    assert sorted(collect_rows(subgraph.triples)) == sorted(collect_rows(towns.triples))
    assert metrics.largest_sorted_scan < MAX_TASK_ROWS


def test_large_membership_update_does_not_shuffle_unaffected_links(spark, tmp_path):
    links_df = spark.range(FACT_COUNT).selectExpr("'T' || id", "'P131'", "'R'")
    units_df = frame(spark, [("R", "P31", "Q38911"), ("S", "P31", "Q38911")], "triples")
    membership = UnitMembership(spark, CZECHIA.levels, str(tmp_path))
    membership.create(units_df.union(links_df))
    edit_exprs = (
        "id",
        JUNE_TIMESTAMP_SQL,
        JUNE_TIMESTAMP_SQL,
        "'add'",
        "'T' || id",
        "'P131'",
        "'S'",
    )
    link_edits_df = frame(spark, [], "graph_changes").union(
        spark.range(400).selectExpr(*edit_exprs)
    )
    with work_of(spark) as metrics:
        membership.apply(link_edits_df, "moves")
    assert_rows(
        membership.read().groupBy("unit_id").count(),
        [("R", FACT_COUNT + 1), ("S", 401)],
    )
    assert metrics.rows_shuffled + metrics.rows_written < FACT_COUNT


def test_renames_do_not_recompute_entities_outside_the_export(spark, towns, tmp_path):
    reassign_country_expr = "IF(p = 'P17' AND s != 'T0', 'Q183', o) AS o"
    graph = towns._replace(
        triples=towns.triples.selectExpr("s", "p", reassign_country_expr)
    )
    export = MaintainedExport(spark, CZECHIA, str(tmp_path))
    export.create(graph)
    edit_exprs = (
        "id",
        JUNE_TIMESTAMP_SQL,
        JUNE_TIMESTAMP_SQL,
        "'set'",
        "'R'",
        "'cs'",
        "'Kraj'",
    )
    renames_df = frame(spark, [], "label_changes").union(
        spark.range(1).selectExpr(*edit_exprs)
    )
    with work_of(spark) as metrics:
        changed_df = export.apply_changes(graph, label_changes=renames_df)
    assert_rows(changed_df.select("entity_id", "admin_level_1"), [("T0", "Kraj")])
    assert metrics.rows_shuffled < FACT_COUNT / 4


@pytest.mark.parametrize(("town", "null_text"), [("NA", "NA"), ("", "")])
def test_rename_adds_record_previously_excluded_for_missing_name(
    spark, towns, tmp_path, town, null_text
):
    triples_df = towns.triples.filter("s = 'T0'").selectExpr(f"'{town}' AS s", "p", "o")
    graph = Graph(triples_df, frame(spark, [], "entity_labels"))
    fields = tuple(
        field for field in CZECHIA.fields if "entity_id" not in field.columns
    )
    spec = replace(
        CZECHIA, fields=fields, csv=replace(CZECHIA.csv, null_text=null_text)
    )
    export = MaintainedExport(spark, spec, str(tmp_path))
    export.create(graph)
    edit_exprs = (
        "id",
        JUNE_TIMESTAMP_SQL,
        JUNE_TIMESTAMP_SQL,
        "'set'",
        f"'{town}'",
        "'cs'",
        "'Ves'",
    )
    renames_df = frame(spark, [], "label_changes").union(
        spark.range(1).selectExpr(*edit_exprs)
    )
    changed_df = export.apply_changes(graph, label_changes=renames_df)
    assert_rows(changed_df.select("change_kind", "name_cs"), [("added", "Ves")])


def test_region_lookup_does_not_shuffle_entire_country(spark, towns):
    triples_df = towns.triples.union(
        frame(spark, [("R", "P17", "Q213")] * 2, "triples")
    )
    with work_of(spark) as metrics:
        assert_rows(regions(triples_df, CZECHIA, [1]), [(1, "R")])
    assert metrics.rows_shuffled < TOWN_COUNT / 4


def test_hierarchy_facts_are_partitioned_without_sorting(spark, towns, long_scans):
    links_df = spark.range(FACT_COUNT).selectExpr("'X' || id", "'P131'", "'R'")
    graph = towns._replace(triples=materialize(towns.triples.union(links_df)))
    with work_of(spark) as metrics:
        assert place_records(graph, CZECHIA, RUN_TIME).rows == TOWN_COUNT
    assert metrics.largest_sorted_write < MAX_TASK_ROWS
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS


def test_selecting_and_ranking_many_statements_has_bounded_task_size(
    spark, towns, tmp_path
):
    statement_exprs = (
        "id",
        f"'T' || (id % {TOWN_COUNT})",
        "'P1082'",
        "string(id)",
        "NULL",
        "'normal'",
        "NULL",
    )
    statements_df = frame(spark, [], "quantity_statements").union(
        spark.range(FACT_COUNT).selectExpr(*statement_exprs)
    )
    tables = materialize(statements_df), frame(spark, [], "measure_units")
    with work_of(spark) as metrics:
        export = export_with_units(towns, CZECHIA, *tables, str(tmp_path), RUN_TIME)
    populations_df = export.records.select("entity_id", "population")
    assert_rows(populations_df, [(f"T{n}", n) for n in range(TOWN_COUNT)])
    assert metrics.largest_shuffle_read < MAX_TASK_ROWS
