"""Test that stored tables stay correct across repeated, interrupted and resumed updates."""

from dataclasses import replace
from datetime import date
from unittest import mock

import pytest

from placeloom.errors import StorageError
from placeloom.jobs import refresh
from placeloom.jobs.refresh import MaintainedExport
from placeloom.jobs.register import SettlementRegister
from placeloom.operators.changes import apply_edits, latest_fact_edits
from placeloom.plans import presets
from placeloom.plans.extraction import extract
from placeloom.plans.spec import Country, Level, Spec
from placeloom.sources.tables import Graph
from placeloom.storage import commits
from placeloom.storage.commits import KeyedTable
from tests.crashes import crash_before_commit
from tests.helpers import (
    RUN_TIME,
    assert_rows,
    read_csv_rows,
    make_edits,
    frame,
    make_graph,
    collect_rows,
)
from tests.worlds import SPECS, ReferenceGraph, RandomWorld, facts_after, apply_renames

SPEC = Spec(
    Country("Q1", "cs"),
    (presets.ID, presets.POPULATION),
    ("Q515",),
    (Level(1, ("Q21",)),),
)
TOWN = {"P17": "Q1", "P31": "Q515"}
APRIL, MAY, JUNE = (date(2025, month, 1) for month in (4, 5, 6))


def test_keyed_table_matches_dict_model_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "key int, n int", max_deltas=2)
    model = {}
    assert_rows(table.read(), [])
    for step in range(7):
        changes = [(key, step, (key + step) % 3 == 0) for key in range(step, step + 4)]
        for _ in range(2):
            table.merge(
                frame(spark, changes, "key int, n int, _deleted boolean"), f"a/{step}_b"
            )
        model.update({key: None if deleted else n for key, n, deleted in changes})
        assert_rows(
            table.read(), [(key, n) for key, n in model.items() if n is not None]
        )
    assert table.tags() == [f"a/{step}_b" for step in range(7)]
    assert len(list(tmp_path.glob("*_snapshot_*"))) == 3


@pytest.mark.parametrize("crash_in", ["lineage", "inherited", "changes", "records"])
def test_refresh_matches_full_extraction_after_crash_recovery(
    spark, tmp_path, crash_in
):
    graph = make_graph(
        spark,
        {
            "north": {"P31": "Q21"},
            "south": {"P31": "Q21"},
            "district": {"P131": "north"},
            "moved_with_district": TOWN | {"P131": "district"},
            "gains_a_root": {"P17": "Q1", "P31": "Q10"},
            "dissolves": TOWN | {"P1082": "3"},
            "grows": TOWN | {"P1082": "5"},
            "edited_in_vain": TOWN | {"P1082": "5"},
            "untouched": TOWN | {"P131": "north"},
        },
    )
    changes_df = make_edits(
        spark,
        [
            (1, "remove", "district", "P131", "north"),
            (2, "add", "district", "P131", "south"),
            (3, "add", "Q10", "P279", "Q515"),
            (4, "add", "dissolves", "P31", "Q19730508"),
            (5, "remove", "grows", "P1082", "5"),
            (6, "add", "grows", "P1082", "6"),
            (7, "add", "edited_in_vain", "P1082", "9"),
        ],
    )
    store_dir = str(tmp_path / "store")
    export = MaintainedExport(spark, SPEC, store_dir)
    export.create(graph)
    initial_rows = collect_rows(export.read())
    with crash_before_commit(f"store/{crash_in}/"):
        export.apply_changes(graph, changes_df)
    assert_rows(export.read(), initial_rows)

    resumed = MaintainedExport(spark, SPEC, store_dir)
    for _ in range(2):
        assert_rows(
            resumed.apply_changes(graph, changes_df),
            [
                ("changed", "moved_with_district", None, "south"),
                ("added", "gains_a_root", None, None),
                ("removed", "dissolves", 3, None),
                ("changed", "grows", 6, None),
            ],
        )
    edited_df = apply_edits(graph.triples, latest_fact_edits(changes_df)).select(
        "s", "p", "o"
    )
    expected_rows = collect_rows(
        extract(Graph(edited_df, graph.labels), SPEC, RUN_TIME)
    )
    published = resumed.publish(str(tmp_path / "out"), RUN_TIME)
    assert_rows(published.records, expected_rows)
    assert len(read_csv_rows(published.path)) == 1 + len(expected_rows)


def test_deltas_larger_than_snapshot_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "_NEGLIGIBLE_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint")
    for size in (1, 5000, 2):
        table.merge(spark.range(size, numPartitions=1), str(size))
    assert table.read().count() == 5000
    assert len(list(tmp_path.glob("*_snapshot_*"))) == 2


def test_refresh_requires_existing_export(spark, tmp_path):
    export = MaintainedExport(spark, SPEC, str(tmp_path))
    with pytest.raises(StorageError, match="created"):
        export.apply_changes(make_graph(spark, {}), make_edits(spark, []))


def test_export_rejects_directory_created_with_different_spec(spark, tmp_path):
    MaintainedExport(spark, SPEC, str(tmp_path)).create(
        make_graph(spark, {"town": TOWN})
    )
    with pytest.raises(StorageError, match="another spec"):
        MaintainedExport(
            spark, replace(SPEC, country=Country("Q2", "cs")), str(tmp_path)
        )


def test_refresh_applies_all_edits_but_traverses_only_when_ancestor_graph_changes(
    spark, tmp_path
):
    units = {"north": {"P31": "Q21"}, "south": {"P31": "Q21"}}
    units["waste"] = {"P31": "Q21", "P131": "south"}
    graph = make_graph(
        spark, units | {"a": TOWN | {"P131": "north"}, "b": TOWN | {"P131": "moor"}}
    )
    export = MaintainedExport(spark, SPEC, str(tmp_path))
    edits = []
    export.create(graph)

    def apply_and_count_traversals(*new_edits):
        edits.extend((len(edits) + 1, *edit) for edit in new_edits)
        spy = mock.Mock(wraps=refresh.resolve_lineage)
        with mock.patch.object(refresh, "resolve_lineage", spy):
            export.apply_changes(graph, make_edits(spark, edits))
        return spy.call_count

    new_town_edits = [
        ("add", "c", prop, value) for prop, value in (TOWN | {"P131": "north"}).items()
    ]
    assert (
        apply_and_count_traversals(
            ("remove", "a", "P131", "north"), ("add", "a", "P131", "moor")
        )
        == 0
    )
    assert apply_and_count_traversals(("add", "b", "P1082", "4"), *new_town_edits) == 0
    assert_rows(
        export.read(), [("a", None, None), ("b", 4, None), ("c", None, "north")]
    )
    assert apply_and_count_traversals(("add", "a", "P131", "waste")) == 1
    assert_rows(
        export.read(), [("a", None, "south"), ("b", 4, None), ("c", None, "north")]
    )


@pytest.mark.parametrize("name", SPECS)
def test_label_changes_skip_traversal_on_random_graph(spark, tmp_path, name):
    world, spec = RandomWorld(seed=8), SPECS[name]
    history, labels = world.history(spark), apply_renames(world.labels, world.renames)
    export = MaintainedExport(spark, spec, str(tmp_path))
    export.create(history.graph)
    fail_on_traversal = mock.patch.object(
        refresh, "resolve_lineage", side_effect=AssertionError
    )
    with fail_on_traversal:
        export.apply_changes(history.graph, label_changes=history.label_changes)
    assert_rows(export.read(), ReferenceGraph(set(world.triples), labels).records(spec))

    export.apply_changes(history.graph, history.changes, history.label_changes)
    ids = sorted({entity for entity, _ in labels})
    new_renames = [
        (1000 + n, RUN_TIME, RUN_TIME, "set", entity, "cs", f"G{n}")
        for n, entity in enumerate(ids)
    ]
    with fail_on_traversal:
        renames_df = frame(spark, world.renames + new_renames, "label_changes")
        export.apply_changes(history.graph, history.changes, renames_df)
    labels = apply_renames(world.labels, world.renames + new_renames)
    reference = ReferenceGraph(facts_after(world.triples, world.edits), labels)
    assert_rows(export.read(), reference.records(spec))


def test_renaming_unit_updates_descendant_records(spark, tmp_path):
    units = {
        "north": {"P31": "Q21", "cs": "A"},
        "south": {"P31": "Q21", "cs": "B", "en": "D"},
    }
    graph = make_graph(spark, units | {"town": TOWN | {"P131": ["north", "south"]}})
    export = MaintainedExport(spark, SPEC, str(tmp_path))
    renames = []
    export.create(graph)
    steps = [
        ("set", "north", "C", "B"),
        ("remove", "south", "X", "C"),
        ("set", "north", "", "D"),
    ]
    for change_id, (op, unit, label, expected_label) in enumerate(steps):
        renames.append((change_id, RUN_TIME, RUN_TIME, op, unit, "cs", label))
        changed_df = export.apply_changes(
            graph, label_changes=frame(spark, renames, "label_changes")
        )
        assert_rows(changed_df, [("changed", "town", None, expected_label)])


def make_exports_df(spark, *rows):
    columns = ("iso_code", "entity_id", "export_date", "name_en")
    records = [dict(zip(columns, row, strict=True), name_local="x") for row in rows]
    return frame(spark, records, "place_records")


def test_register_resumes_after_crash_and_skips_merged_exports(spark, tmp_path):
    exports_df = make_exports_df(
        spark,
        *[("XA", "returns", day, "a") for day in (APRIL, JUNE)],
        ("XA", "emptied", APRIL, "a"),
        ("XA", "emptied", MAY, ""),
        ("XA", "emptied", JUNE, None),
        ("XA", "vanishes", MAY, "a"),
        ("XB", "country_skips", APRIL, "a"),
    )
    columns = (
        "entity_id",
        "name_en",
        "first_seen",
        "last_seen",
        "last_changed",
        "is_active",
    )
    register = SettlementRegister(spark, str(tmp_path))
    with crash_before_commit(str(MAY)):
        register.merge(exports_df)
    assert_rows(
        register.read().select("last_seen", "is_active").distinct(), [(APRIL, True)]
    )

    resumed = SettlementRegister(spark, str(tmp_path))
    assert resumed.merge(exports_df) == [MAY, JUNE]
    assert resumed.merge(exports_df) == []
    assert resumed.merge(
        make_exports_df(spark, ("XC", "country_is_late", MAY, "a"))
    ) == [MAY]
    assert_rows(
        resumed.read().select(*columns),
        [
            ("returns", "a", APRIL, JUNE, APRIL, True),
            ("emptied", None, APRIL, JUNE, MAY, True),
            ("vanishes", "a", MAY, MAY, MAY, False),
            ("country_skips", "a", APRIL, APRIL, APRIL, True),
            ("country_is_late", "a", MAY, MAY, MAY, True),
        ],
    )
