"""Test that index-based extraction matches full-graph extraction while scanning few rows."""

import pytest

from placeloom.errors import StorageError
from placeloom.indexes import excerpts
from placeloom.indexes.entities import EntityStore
from placeloom.indexes.excerpts import IndexedGraph
from placeloom.indexes.points import PointIndex
from placeloom.plans import presets
from placeloom.plans.extraction import NAME_ORDER, extract
from placeloom.plans.spec import Country, Filters, Level, Spec
from placeloom.sources.tables import Graph
from tests.helpers import RUN_TIME, assert_rows, frame
from tests.work import work_of
from tests.worlds import SPECS, ReferenceGraph, RandomWorld, facts_after, apply_renames

EXCERPT_SPEC = Spec(
    Country("Q1", "cs"),
    (presets.ID, presets.local_name_field("cs"), presets.COORDINATES),
    ("Q532",),
    (Level(1, ("Q21",)),),
    Filters(bounding_box=(0.0, 0.0, 0.25, 0.5)),
)


def make_village_grid(spark, count: int) -> Graph:
    """Build a grid of synthetic villages 0.25 degrees apart, with one district per row of 200."""
    ids_df = spark.range(count).selectExpr(
        "id", "'V' || id AS v", "'D' || (id div 200) AS d"
    )
    point = "'Point(' || (id % 200 / 4) || ' ' || ((id div 200) / 4) || ')'"
    stack_args = f"v, 'P17', 'Q1', v, 'P31', 'Q532', v, 'P131', d, v, 'P625', {point}, d, 'P31', 'Q21'"
    return Graph(
        ids_df.selectExpr(f"stack(5, {stack_args}) AS (s, p, o)"),
        ids_df.selectExpr(
            "stack(2, v, 'cs', lower(v), d, 'en', lower(d)) AS (id, lang, label)"
        ),
    )


@pytest.fixture(scope="module")
def edited_world(spark, tmp_path_factory) -> tuple[IndexedGraph, ReferenceGraph]:
    world = RandomWorld(seed=5)
    index_dir = str(tmp_path_factory.mktemp("index"))
    history = world.history(spark)
    store = EntityStore(spark, index_dir)
    store.store(history.graph)
    store.apply_changes(history.changes, history.label_changes)
    triples = facts_after(world.triples, world.edits)
    reference = ReferenceGraph(triples, apply_renames(world.labels, world.renames))
    return IndexedGraph(spark, index_dir), reference


@pytest.mark.parametrize(("name", "walked_levels"), [("typed", 16), ("regional", 1)])
def test_lookup_by_id_reflects_applied_changes(
    spark, edited_world, monkeypatch, name, walked_levels
):
    monkeypatch.setattr(excerpts, "MAX_WALK_LEVELS", walked_levels)
    (index, reference), spec = edited_world, SPECS[name]
    ids = [f"N{n}" for n in range(0, 40, 3)]
    expected = [record for record in reference.records(spec) if record[0] in ids]
    assert expected
    ids_df = frame(
        spark,
        [(entity_id,) for entity_id in (*ids, *ids, None, "unknown")],
        "id string",
    )
    assert_rows(index.records_of(spec, ids_df).drop(*NAME_ORDER), expected)


def test_spec_without_bounding_box_returns_full_graph(edited_world):
    index, reference = edited_world
    expected = [
        (s, p, o) for (s, p), values in reference.values.items() for o in values
    ]
    assert_rows(index.for_spec(SPECS["typed"]).triples, expected)


def test_bounding_box_scan_does_not_scale_with_graph_size(spark, tmp_path):
    rows_read = []
    for count in (4_000, 40_000):
        graph = make_village_grid(spark, count)
        index_dir = str(tmp_path / str(count))
        EntityStore(spark, index_dir).store(graph)
        PointIndex(spark, index_dir).store(graph.triples)
        with work_of(spark) as metrics:
            subgraph = IndexedGraph(spark, index_dir).for_spec(EXCERPT_SPEC)
        rows_read.append(metrics.rows_read)
    ids_in_box = (0, 1, 2, 200, 201, 202)
    expected = [
        (f"V{n}", f"v{n}", n // 200 / 4, n % 200 / 4, f"d{n // 200}")
        for n in ids_in_box
    ]
    assert_rows(extract(subgraph, EXCERPT_SPEC, RUN_TIME).drop("export_date"), expected)
    assert rows_read[1] < min(2 * rows_read[0], 40_000 / 10), rows_read


def test_missing_index_raises_storage_error(spark, tmp_path):
    with pytest.raises(StorageError, match="nothing has been stored"):
        IndexedGraph(spark, str(tmp_path)).for_spec(EXCERPT_SPEC)
