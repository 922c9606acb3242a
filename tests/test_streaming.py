"""Tests for exactly-once results in streaming jobs under late data, duplicates and crashes."""

import json
import os
from datetime import UTC, datetime, timedelta

import pytest

from placeloom.jobs.load import load_dump_lines
from placeloom.plans import presets
from placeloom.plans.spec import Country, Spec
from placeloom.session import run_concurrently
from placeloom.sinks import tables
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage.files import exists
from placeloom.storage.scratch import materialize
from placeloom.streaming.activity import EditActivity
from placeloom.streaming.dumps import IncrementalGraphStore
from placeloom.streaming.edits import LiveGraph
from placeloom.streaming.exports import LiveExport
from placeloom.streaming.responses import LatestRecords
from placeloom.streaming.runner import (
    replay_table,
    start_foreach_batch,
    read_dump_stream,
    read_table_stream,
)
from tests.crashes import crash_before_commit
from tests.helpers import (
    assert_rows,
    make_edits,
    frame,
    make_graph,
    list_part_files,
    collect_rows,
)


class StreamSourceDir:
    """A directory of Parquet files used as the streaming source for one table."""

    def __init__(self, spark, path, table):
        self.spark = spark
        self.folder = str(path)
        self.table = table

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return read_table_stream(self.spark, self.folder, self.table, files_per_batch=1)


@pytest.fixture
def edits(spark, tmp_path):
    return StreamSourceDir(spark, tmp_path / "inbox", "graph_changes")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_replay_emits_all_rows_across_multiple_batches(spark, sample_dir, store):
    batches = []
    stream_df = replay_table(spark, sample_dir, "graph_changes", ["received_at"])
    query = start_foreach_batch(
        stream_df, store, lambda batch, tag: batches.append(collect_rows(batch)), None
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert_rows(read_table(spark, sample_dir, "graph_changes"), sum(batches, []))


def test_batch_cleans_up_only_its_own_scratch_tables(spark, edits, store):
    existing_df = materialize(make_edits(spark, [(1, "add", "a", "P1", "x")]))
    scratch_files = []

    def process_batch(batch, tag):
        [materialized_df] = run_concurrently(spark, lambda: materialize(batch))
        scratch_files.extend(materialized_df.inputFiles())

    edits.deliver(existing_df)
    start_foreach_batch(edits.stream(), store, process_batch, None).awaitTermination()
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert existing_df.count() == 1


def test_out_of_order_add_does_not_restore_removed_triple(spark, edits, store):
    triples_df = frame(
        spark, [("a", "P1", "x"), ("a", "P1", "x"), ("a", "P1", "y")], "triples"
    )

    def run_stream():
        graph = LiveGraph(spark, store)
        graph.follow(triples_df, edits.stream()).awaitTermination()
        return graph.read().selectExpr("o", "minute(last_changed_at)")

    edits.deliver(
        make_edits(spark, [(5, "remove", "a", "P1", "x"), (6, "add", "a", "P1", "z")])
    )
    assert_rows(run_stream(), [("y", None), ("z", 6)])
    late_edits = [
        (1, "add", "a", "P1", "x"),
        (2, "remove", "a", "P1", "z"),
        (3, "add", "a", "P1", "y"),
    ]
    edits.deliver(make_edits(spark, late_edits))
    with crash_before_commit("batch-1"):
        run_stream()
    edits.deliver(make_edits(spark, late_edits))
    assert_rows(run_stream(), [("y", 3), ("z", 6)])


def test_export_is_up_to_date_after_each_batch(spark, edits, store):
    spec = Spec(Country("Q1", "en"), (presets.ID, presets.POPULATION), ("Q515",))
    graph = make_graph(
        spark, {"a": {"P17": "Q1", "P31": "Q515"}, "b": {"P17": "Q1", "P31": "Q10"}}
    )

    def run_stream():
        export = LiveExport(graph, spec, store)
        export.follow(edits.stream()).awaitTermination()
        return export.read()

    edits.deliver(make_edits(spark, [(5, "add", "Q10", "P279", "Q515")]))
    assert_rows(run_stream(), [("a", None), ("b", None)])
    edits.deliver(
        make_edits(
            spark, [(6, "add", "b", "P1082", "7"), (7, "remove", "a", "P17", "Q1")]
        )
    )
    with crash_before_commit("/records/", "batch-1"):
        run_stream()
    edits.deliver(make_edits(spark, [(4, "remove", "Q10", "P279", "Q515")]))
    assert_rows(run_stream(), [("b", 7)])


def test_duplicate_and_late_edits_are_counted_once(spark, edits, store):
    triples_df = make_graph(spark, {"a": {"P17": ["Q1", "Q1", "Q2"]}}).triples

    def run_stream():
        query = EditActivity(triples_df, store).follow(edits.stream())
        query.awaitTermination()
        return query

    first_batch = [(600, "add", "a", "P1", "x"), (1, "add", "b", "P1", "x")]
    edits.deliver(make_edits(spark, first_batch + first_batch))
    assert run_stream().lastProgress.stateOperators == []
    second_batch = [
        *first_batch,
        (59, "remove", "b", "P1", "x"),
        (2, "ping", "b", "", ""),
    ]
    edits.deliver(make_edits(spark, second_batch))
    with crash_before_commit("batch-1"):
        run_stream()
    run_stream()
    counts_df = EditActivity(triples_df, store).read()
    assert_rows(
        counts_df.selectExpr(
            "country_id", "hour(hour_start)", "add_count", "remove_count"
        ),
        [("Q1", 10, 1, 0), ("Q2", 10, 1, 0), ("unknown", 0, 1, 1)],
    )


def test_batch_written_but_not_checkpointed_is_not_double_counted(spark, edits, store):
    class CrashAfterWriteActivity(EditActivity):
        def apply(self, batch, tag):
            super().apply(batch, tag)
            raise OSError("made-up crash")

    triples_df = make_graph(spark, {}).triples
    edits.deliver(make_edits(spark, [(1, "add", "a", "P1", "x")]))
    with pytest.raises(Exception, match="made-up crash"):
        CrashAfterWriteActivity(triples_df, store).follow(
            edits.stream()
        ).awaitTermination()
    edits.deliver(
        make_edits(spark, [(1, "add", "a", "P1", "x"), (2, "add", "a", "P1", "y")])
    )
    activity = EditActivity(triples_df, store)
    activity.follow(edits.stream()).awaitTermination()
    assert_rows(activity.read().select("add_count"), [(2,)])


def test_out_of_order_response_does_not_overwrite_newer_record(spark, tmp_path, store):
    spec = Spec(Country("Q1", "en"), (presets.ID, presets.local_name_field("en")))
    source = StreamSourceDir(spark, tmp_path / "inbox", "query_responses")

    def make_response(response_id, day, **names):
        bindings = [
            {"settlement": {"value": entity}, "settlementLabel": {"value": name}}
            for entity, name in names.items()
        ]
        body = json.dumps({"results": {"bindings": bindings}}) if names else "timed out"
        return (response_id, 1, None, 1, 200, datetime(2025, 6, day, tzinfo=UTC), body)

    def run_stream():
        records = LatestRecords(spark, spec, store)
        records.follow(source.stream()).awaitTermination()
        return records

    source.deliver(
        frame(
            spark,
            [make_response(1, 5, Q1="new", Q2="old"), make_response(2, 5)],
            source.table,
        )
    )
    run_stream()
    second_batch = [
        make_response(3, 4, Q1="stale"),
        make_response(4, 6, Q1="", Q2="new"),
        make_response(2, 5),
    ]
    source.deliver(frame(spark, second_batch, source.table))
    with crash_before_commit("/records/", "batch-1"):
        run_stream()
    records = run_stream()
    assert_rows(records.read().drop("fetched_at"), [("Q1", "new", 1), ("Q2", "new", 4)])
    assert_rows(records.rejected_bindings(), [(4, 1, 1, "Q1", "name_en")])
    assert_rows(records.unusable_responses().select("response_id"), [(2,)])


def test_triples_are_deduplicated_across_files(spark, tmp_path, store):
    format_triple = '<http://kg.example/entity/Q1> <http://kg.example/prop/direct/P1> "{}" .\n'.format
    label_line = '<http://kg.example/entity/Q1> <http://vocab.example/rdf-schema#label> "n"@en .\n'
    source_dir = tmp_path / "inbox"
    (source_dir / "later").mkdir(parents=True)

    def run_stream():
        graph = IncrementalGraphStore(spark, store)
        graph.follow(
            read_dump_stream(spark, str(source_dir), files_per_batch=1)
        ).awaitTermination()
        return graph

    (source_dir / "1.nt").write_text(
        format_triple("x") + format_triple("x") + label_line
    )
    run_stream()
    # Synthetic edge case: a file with a decades-old modification time and a truncated last line.
    (source_dir / "later/2.nt").write_text(
        format_triple("x") + format_triple("y") + label_line + "<http://kg.exa\n"
    )
    os.utime(source_dir / "later/2.nt", (1, 1))
    with crash_before_commit("batch-1"):
        run_stream()
    assert_rows(run_stream().malformed_lines(), [("later/2.nt", "<http://kg.exa")])
    stored_graph = read_graph(spark, store)
    assert_rows(stored_graph.triples, [("Q1", "P1", "x"), ("Q1", "P1", "y")])
    assert_rows(stored_graph.labels, [("Q1", "en", "n")])


def dump_lines(spark, *triples):
    format_line = (
        '<http://kg.example/entity/{}> <http://kg.example/prop/direct/{}> "{}" .'.format
    )
    rows = [("a.nt", format_line(*triple)) for triple in triples]
    return frame(spark, rows, "file_name string, line_text string")


def test_partially_written_batch_is_retried_without_duplicates(
    spark, store, monkeypatch
):
    triples = [("Q1", "P1", "x"), ("Q1", "P2", "x")]
    original_move = tables.move

    def failing_move(session, source, target):
        if "p=P2" in target:
            raise OSError("made-up crash")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(tables, "move", failing_move)
        IncrementalGraphStore(spark, store).apply(dump_lines(spark, *triples), "one")
    for tag in ("one", "one", "two"):
        IncrementalGraphStore(spark, store).apply(dump_lines(spark, *triples), tag)
    assert_rows(read_graph(spark, store).triples, triples)


def test_batch_loaded_store_accepts_incremental_updates(spark, store):
    existing_triple = ("Q1", "P1", "x")
    new_triple = ("Q2", "P1", "x")
    load_dump_lines(dump_lines(spark, existing_triple), store)
    IncrementalGraphStore(spark, store).apply(
        dump_lines(spark, existing_triple, new_triple), "one"
    )
    assert_rows(read_graph(spark, store).triples, [existing_triple, new_triple])


def test_deduplication_reads_only_seen_ids_for_batch_dates(spark, store):
    activity = EditActivity(make_graph(spark, {}).triples, store)
    edit_df = make_edits(spark, [(1, "add", "a", "P1", "x")])
    activity.apply(edit_df, "one")
    # Deliberately corrupt the first day's seen IDs so that any batch reading them fails.
    for path in list_part_files(f"{store}/seen"):
        path.write_bytes(b"unreadable")
    next_day_df = edit_df.withColumn(
        "changed_at", edit_df.changed_at + timedelta(days=1)
    )
    activity.apply(next_day_df.withColumn("change_id", edit_df.change_id + 1), "two")
    assert_rows(
        activity.read().selectExpr("day(hour_start)", "add_count"), [(1, 1), (2, 1)]
    )
