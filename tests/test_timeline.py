"""Tests for record history against point-in-time extractions, and for deriving edits."""

from datetime import UTC, date, datetime, timedelta
from itertools import groupby

import pytest

from placeloom.jobs.archive import ExportArchive, backfill, place_records
from placeloom.jobs.compare import derive_edits
from placeloom.jobs.timeline import Timeline
from placeloom.operators import periods
from placeloom.operators.changes import apply_graph_edits
from placeloom.plans import presets
from placeloom.plans.timeline import (
    GraphHistory,
    build_record_versions,
    build_daily_snapshots,
)
from placeloom.queries import sql_parts as sql
from placeloom.queries.extraction import EXTRACT_COUNTRY_SQL
from placeloom.queries.settings import read_history
from placeloom.sources.tables import Graph, read_table
from tests.helpers import (
    RUN_TIME,
    assert_rows,
    make_edits,
    frame,
    make_graph,
    collect_rows,
)
from tests.work import work_of
from tests.worlds import (
    SPECS,
    START,
    ReferenceGraph,
    RandomWorld,
    facts_after,
    apply_renames,
)

TICK = timedelta(microseconds=1)


def reference_records_at(dataset: RandomWorld, spec, as_of: datetime) -> list[tuple]:
    edits, renames = (
        [edit for edit in log if edit[1] <= as_of]
        for log in (dataset.edits, dataset.renames)
    )
    graph = ReferenceGraph(
        facts_after(dataset.triples, edits), apply_renames(dataset.labels, renames)
    )
    return graph.records(spec)


def reference_versions(dataset: RandomWorld, spec) -> list[tuple]:
    start_times = [None, *sorted({edit[1] for edit in dataset.edits + dataset.renames})]
    snapshots = [
        {row[0]: row for row in reference_records_at(dataset, spec, ts or START - TICK)}
        for ts in start_times
    ]
    versions = []
    for entity in set().union(*snapshots):
        states = zip(
            [snapshot.get(entity) for snapshot in snapshots],
            start_times,
            [*start_times[1:], None],
        )
        runs = [
            list(run)
            for record, run in groupby(states, lambda state: state[0])
            if record
        ]
        versions += [
            (version_no, run[0][1], run[-1][2], *run[0][0])
            for version_no, run in enumerate(runs, 1)
        ]
    return versions


@pytest.mark.parametrize("name", SPECS)
def test_versions_match_point_in_time_extractions(spark, tmp_path, name):
    dataset = RandomWorld(seed=6)
    spec = SPECS[name]
    timeline = Timeline(spark, str(tmp_path))
    timeline.build(dataset.history(spark), spec)
    expected = reference_versions(dataset, spec)
    assert len(expected) > 50
    assert_rows(timeline.read(), expected)
    timestamps = [START - TICK, START, START + timedelta(hours=30) - TICK, RUN_TIME]
    expected_snapshots = [
        (ts, *row)
        for ts in timestamps
        for row in reference_records_at(dataset, spec, ts)
    ]
    assert_rows(
        timeline.at([*timestamps, START.replace(tzinfo=None)]), expected_snapshots
    )


def test_versions_match_reference_without_broadcasts_or_path_doubling(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(periods, "FEW_JUMPS", 0)
    monkeypatch.setattr(periods, "MAX_JUMP_GROWTH", 0)
    dataset = RandomWorld(seed=2, places=20, edits=200)
    versions_df = build_record_versions(dataset.history(spark), SPECS["typed"])
    assert_rows(
        versions_df.drop("_entity"), reference_versions(dataset, SPECS["typed"])
    )


def test_daily_snapshots_reflect_state_just_before_start_of_day(spark):
    dataset = RandomWorld(seed=3, hours=150)
    spec = SPECS["typed"]
    midnights = [START + timedelta(days=days) for days in (5, -3, 0, 1, 2, 4)]
    snapshots_df = build_daily_snapshots(
        dataset.history(spark), spec, [ts.date() for ts in midnights]
    )
    expected = [
        (*row, ts.date())
        for ts in midnights
        for row in reference_records_at(dataset, spec, ts - TICK)
    ]
    assert_rows(snapshots_df.drop("_entity", "_name"), expected)


def test_heavily_edited_entity_avoids_quadratic_self_join(spark):
    edit_count = 20_000
    time_expr = "timestamp_seconds(600 * id)"
    triple_exprs = ("'a'", "'P1082'", f"string({edit_count} - id)")
    decreasing_edits_df = spark.range(edit_count).selectExpr(
        "id", time_expr, time_expr, "'add'", *triple_exprs
    )
    graph = make_graph(spark, {"a": {"P17": "Q1", "P31": "Q80"}})
    history = GraphHistory(
        graph,
        make_edits(spark, []).union(decreasing_edits_df),
        frame(spark, [], "label_changes"),
    )
    with work_of(spark) as metrics:
        actual = collect_rows(
            build_record_versions(history, SPECS["typed"]).select(
                "version_no", "population"
            )
        )
    assert sorted(actual) == list(enumerate([None, *range(edit_count, 0, -1)], start=1))
    assert metrics.rows_shuffled < 50 * edit_count


def test_sample_timeline_matches_point_in_time_sql_exports(
    spark, data_dir, duck, tmp_path
):
    timeline = Timeline(spark, str(tmp_path))
    timeline.build(read_history(spark, data_dir), presets.CZECHIA)
    median_edit_time = duck.sql(
        "SELECT quantile_disc(epoch(changed_at), 0.5) FROM graph_changes"
    )
    [(epoch_seconds,)] = median_edit_time.fetchall()
    for as_of in (START - TICK, datetime.fromtimestamp(epoch_seconds, UTC), RUN_TIME):
        as_of_filter = f"changed_at <= TIMESTAMPTZ '{as_of}'"
        expected = duck.sql(f"""
            WITH edited AS MATERIALIZED (SELECT s, p, o FROM {sql.edited_graph(as_of_filter)}),
            renamed AS MATERIALIZED {sql.edited_labels(as_of_filter)}
            SELECT * EXCLUDE (export_date) FROM (
                WITH triples AS (FROM edited), entity_labels AS (FROM renamed)
                {EXTRACT_COUNTRY_SQL})""")
        assert_rows(timeline.at([as_of]).drop("moment"), expected.fetchall())


def test_fifty_day_backfill_reads_fewer_rows_than_two_extractions(
    spark, sample_dir, tmp_path
):
    history = read_history(spark, sample_dir)
    spec = presets.CZECHIA
    dates = [date(2025, 5, 25) + timedelta(days=offset) for offset in range(50)]
    with work_of(spark) as extraction_metrics:
        baseline = place_records(history.graph, spec, dates[0])
    with work_of(spark) as backfill_metrics:
        counts = backfill(history, spec, dates, ExportArchive(spark, str(tmp_path)))
    assert list(counts) == dates and counts[dates[0]] == baseline.rows
    assert backfill_metrics.rows_read < 2 * extraction_metrics.rows_read


def test_applying_derived_edits_reproduces_new_graph(spark, tmp_path):
    dataset = RandomWorld(seed=4)
    old_graph = dataset.history(spark).graph
    output_dir = str(tmp_path)
    triples = facts_after(dataset.triples, dataset.edits)
    labels = {
        (*key, label)
        for key, label in apply_renames(dataset.labels, dataset.renames).items()
        if label
    }
    new_graph = Graph(
        frame(spark, [*triples] * 2, "triples"), frame(spark, labels, "entity_labels")
    )

    first_run_rows = [
        collect_rows(df)
        for df in derive_edits(old_graph, new_graph, RUN_TIME, output_dir, 100)
    ]
    derive_edits(old_graph, new_graph, RUN_TIME, output_dir, 100)
    stored_dfs = [
        read_table(spark, output_dir, name)
        for name in ("graph_changes", "label_changes")
    ]
    for df, rows in zip(stored_dfs, first_run_rows):
        assert_rows(df, rows)
        assert sorted(row[0] for row in rows) == list(range(100, 100 + len(rows)))
        assert {row[1:3] for row in rows} == {(RUN_TIME, RUN_TIME)}
    assert len(first_run_rows[0]) == len(triples ^ set(dataset.triples))
    rebuilt_graph = apply_graph_edits(old_graph, *stored_dfs)
    assert set(collect_rows(rebuilt_graph.triples)) == triples
    assert set(collect_rows(rebuilt_graph.labels.filter("label != ''"))) == labels
    assert [
        df.count() for df in derive_edits(new_graph, new_graph, RUN_TIME, output_dir)
    ] == [0, 0]
