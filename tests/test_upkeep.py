"""Test that incremental updates match a full recompute and read only the affected data."""

import pytest

from placeloom.errors import StorageError
from placeloom.jobs.load import load_dump_lines
from placeloom.sources.tables import Graph
from placeloom.storage import sorted_files
from placeloom.streaming.dumps import IncrementalGraphStore
from placeloom.streaming.exports import LiveExport
from placeloom.streaming.membership import UnitMembership
from tests.crashes import crash_before_commit
from tests.helpers import assert_rows, make_edits, frame, make_graph
from tests.work import work_of
from tests.worlds import (
    LEVELS,
    SPECS,
    ReferenceGraph,
    RandomWorld,
    facts_after,
    apply_renames,
)


def reference_memberships(triples) -> list[tuple]:
    graph = ReferenceGraph(triples, {})
    return [
        (entity, level.number, *unit)
        for entity in graph.subjects
        for level in LEVELS
        for unit in graph.units(entity, level).items()
    ]


@pytest.mark.parametrize("page_rows", [1, 128], ids=["walking", "doubling"])
def test_memberships_match_reference_after_each_batch(
    spark, tmp_path, monkeypatch, page_rows
):
    monkeypatch.setattr(sorted_files, "PAGE_ROWS", page_rows)
    world = RandomWorld(page_rows, places=120)
    table = UnitMembership(spark, LEVELS, str(tmp_path))
    table.create(frame(spark, world.triples, "triples"))
    assert_rows(table.read(), reference_memberships(set(world.triples)))
    for start, end in [(0, 15), (10, 60), (60, None)]:
        table.apply(
            frame(spark, world.edits[start:end], "graph_changes"), f"from-{start}"
        )
        assert_rows(
            table.read(),
            reference_memberships(facts_after(world.triples, world.edits[:end])),
        )


@pytest.mark.parametrize("step", ["/by_subject/", "/by_object/", "/units/"])
def test_disconnected_cycle_loses_memberships_after_crash_recovery(
    spark, tmp_path, step
):
    cyclic_entities = {
        "a": {"P131": ["b", "top"]},
        "b": {"P131": "a"},
        "c": {"P131": ["b", "far"]},
    }
    graph = make_graph(
        spark, cyclic_entities | {"far": {"P131": "top"}, "top": {"P31": "Q92"}}
    )
    table = UnitMembership(spark, LEVELS, str(tmp_path))
    table.create(graph.triples)
    edge_removal_df = make_edits(spark, [(1, "remove", "a", "P131", "top")])
    with crash_before_commit(step, "severing"):
        table.apply(edge_removal_df, "severing")
    resumed = UnitMembership(spark, LEVELS, str(tmp_path))
    resumed.apply(edge_removal_df, "severing")
    assert_rows(
        resumed.read().select("entity_id", "hops"), [("top", 0), ("far", 1), ("c", 2)]
    )


def test_membership_rejects_directory_created_with_different_levels(spark, tmp_path):
    triples = make_graph(spark, {}).triples
    UnitMembership(spark, LEVELS, str(tmp_path)).create(triples)
    with pytest.raises(StorageError, match="another spec"):
        UnitMembership(spark, LEVELS[:1], str(tmp_path)).create(triples)


@pytest.mark.parametrize("name", SPECS)
def test_live_export_matches_reference_after_each_batch(spark, tmp_path, name):
    world = RandomWorld(seed=7, places=80)
    spec = SPECS[name]
    export = LiveExport(world.history(spark).graph, spec, str(tmp_path))
    export.create()
    for start, end in [(0, 30), (20, 150), (150, None)]:
        export.apply(
            frame(spark, world.edits[start:end], "graph_changes"), f"from-{start}"
        )
        triples = facts_after(world.triples, world.edits[:end])
        assert_rows(
            export.read(),
            ReferenceGraph(triples, apply_renames(world.labels, [])).records(spec),
        )


def make_country_graph(spark, num_districts: int) -> Graph:
    """Build a graph of districts with 20 villages each, spread across four regions."""
    village_props = "'P17', 'Q1', 'P31', 'Q80', 'P131', 'D' || (id DIV 20)"
    villages = spark.range(20 * num_districts).selectExpr(
        "'V' || id", f"stack(3, {village_props})"
    )
    district_expr = "stack(2, 'P31', 'Q92', 'P131', 'R' || (id % 4))"
    districts = spark.range(num_districts).selectExpr("'D' || id", district_expr)
    regions = spark.range(4).selectExpr("'R' || id", "'P31'", "'Q91'")
    triples = villages.union(districts).union(regions).toDF("s", "p", "o")
    labels = triples.filter("p = 'P31'").selectExpr(
        "s AS id", "'cs' AS lang", "lower(s) AS label"
    )
    return Graph(triples, labels)


REPARENT_EDITS = [(1, "remove", "D7", "P131", "R3"), (2, "add", "D7", "P131", "R0")]
NO_OP_EDITS = [(3, "add", "R1", "P31", "Q91"), (4, "remove", "R2", "P131", "R0")]


def test_reparenting_district_processes_only_its_subtree(spark, tmp_path):
    table = UnitMembership(spark, LEVELS[:1], str(tmp_path))
    table.create(make_country_graph(spark, 5000).triples)
    with work_of(spark) as metrics:
        table.apply(make_edits(spark, REPARENT_EDITS + NO_OP_EDITS), "move")
    lookup_ids_df = frame(spark, [("V139",), ("V140",)], "id string")
    assert_rows(table.read(lookup_ids_df), [("V139", 1, "R2", 2), ("V140", 1, "R0", 2)])
    # At most one page per table (3) is read for the district, each village and the new region (22).
    assert (
        metrics.rows_read < 3 * 22 * sorted_files.PAGE_ROWS
        and metrics.rows_written < 300
    )


def test_edit_batch_cost_does_not_scale_with_graph_size(spark, tmp_path):
    population_edits = [(5 + n, "add", f"V{97 * n}", "P1082", "7") for n in range(100)]
    rows_read = []
    for num_districts in (500, 5000):
        export = LiveExport(
            make_country_graph(spark, num_districts),
            SPECS["typed"],
            f"{tmp_path}/{num_districts}",
        )
        export.create()
        with work_of(spark) as metrics:
            export.apply(
                make_edits(spark, REPARENT_EDITS + NO_OP_EDITS + population_edits),
                "batch",
            )
        rows_read.append(metrics.rows_read)
        agg_exprs = "count(*)", "count(population)", "count_if(admin_level_1 = 'r0')"
        assert_rows(
            export.read().selectExpr(*agg_exprs),
            [(20 * num_districts, 100, 5 * num_districts + 20)],
        )
    assert rows_read[1] < 2 * rows_read[0]


def test_incremental_dump_cost_does_not_scale_with_store_size(
    spark, tmp_path, as_if_large
):
    def make_dump_lines(ids_df):
        template = (
            '<http://kg.example/entity/Q%d> <http://kg.example/prop/direct/P%d> "x" .'
        )
        line_expr = f"format_string('{template}', id DIV 3, id % 3) AS line_text"
        return ids_df.selectExpr("'a.nt' AS file_name", line_expr)

    run_metrics = []
    for size in (60_000, 600_000):
        load_dump_lines(make_dump_lines(spark.range(0, size, 2)), f"{tmp_path}/{size}")
        store = IncrementalGraphStore(spark, f"{tmp_path}/{size}")
        store.apply(make_dump_lines(spark.range(0)), "nothing")
        with work_of(spark) as metrics:
            store.apply(make_dump_lines(spark.range(0, 59_900, 599)), "batch")
        assert store.read().triples.count() == size // 2 + 50
        run_metrics.append(metrics)
    assert (
        run_metrics[1].rows_read < 1.5 * run_metrics[0].rows_read
        and run_metrics[1].rows_shuffled < 1000
    )
