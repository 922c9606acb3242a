"""The mechanisms that large and lopsided inputs depend on."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, repeat

from placeloom.analysis import class_counts
from placeloom.errors import StorageError
from placeloom.operators import joins, reachability, traversal
from placeloom.operators.ordering import keep_first
from placeloom.plans import inheritance, presets
from placeloom.plans.extraction import extract
from placeloom.queries import extraction, publishing, responses
from placeloom.sources.tables import read_graph
from placeloom.storage import scratch, sizing
from tests.helpers import (
    RUN_TIME,
    assert_rows,
    frame,
    get_physical_plan,
    collect_rows,
    session_settings,
)
from tests.work import work_of

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_hot_key_is_split_even_between_aggregations_by_that_key(spark):
    rows = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    table = spark.range(60_000).groupBy(expr("id DIV 2 AS key")).count()
    settings = {
        BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, settings):
        plans, totals = [], []
        for joined in (rows.join(table, "key"), joins.skew_join(rows, table, "key")):
            result = joined.groupBy("key").agg(F.sum("id"), F.sum("count"))
            totals.append(sorted(result.collect()))
            plans.append(get_physical_plan(result))
    assert totals[0] == totals[1]
    assert ["skew=true" in plan for plan in plans] == [False, True]


@pytest.mark.parametrize(
    ("threshold", "is_small"), [("1MB", True), ("1k", False), ("-1", False)]
)
def test_broadcast_depends_on_measured_bytes(spark, threshold, is_small):
    table = sizing.save_measured(
        spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        joined = joins.skew_join(spark.range(10**6), table, "id")
        assert (table.rows, table.is_small) == (10, is_small)
        assert (
            "strategy=broadcast" in get_physical_plan(joined, "extended")
        ) == is_small


@pytest.mark.parametrize("threshold", ["1MB", "1"])
def test_prefilter_broadcasts_or_uses_the_runtime_filter(spark, sample_dir, threshold):
    triples = read_graph(spark, sample_dir).triples
    wanted = sizing.measure(triples.filter("p = 'P17' AND o = 'Q214'").select("s"))
    ids = {row.s for row in wanted.frame.collect()}
    any_scan = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: threshold, **any_scan}):
        kept = joins.prefilter(triples, "s", wanted)
        assert ("might_contain" in get_physical_plan(kept)) == (threshold == "1")
        assert_rows(kept, [row for row in collect_rows(triples) if row[0] in ids])


def test_id_check_reads_only_the_properties_that_specs_mention(spark, sample_dir):
    scans = get_physical_plan(extraction.check_spec_ids(spark, sample_dir)).split(
        "\n\n"
    )
    [scan] = [step for step in scans if "triples.parquet" in step]
    assert "PushedFilters: [In(p, [" in scan and "P1566" not in scan


def test_a_ring_of_classes_is_counted_without_its_pairs(spark, monkeypatch):
    size, closures = 20_000, []
    following = f"'C' || (id + 1) % {size} AS o"
    ring = spark.range(size).selectExpr("'C' || id AS s", "'P279' AS p", following)
    rest = [
        ("C7", "P279", "top"),
        ("leaf", "P279", "C9"),
        ("a", "P31", "C1"),
        ("a", "P31", "leaf"),
    ]

    def recording(*arguments):
        closures.append(traversal.spread(*arguments))
        return closures[-1]

    monkeypatch.setattr(reachability, "spread", recording)
    counts = class_counts.class_instance_counts(
        ring.union(frame(spark, rest, "triples"))
    )
    on_ring = [(f"C{number}", int(number == 1), 1, size) for number in range(size)]
    assert_rows(counts, [*on_ring, ("top", 0, 1, size + 1), ("leaf", 1, 1, 0)])
    assert [closure.frame.count() for closure in closures] == [1, 0]


def test_lost_observation_is_replaced_by_a_second_look(spark, monkeypatch):
    released = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda self: released.wait()))
    monkeypatch.setattr(sizing, "OBSERVATION_WAIT_SECONDS", 0.01)
    saved = sizing.save_measured(spark.range(5), top="max(id)")
    released.set()
    assert (saved.rows, saved.metrics) == (5, {"top": 4})


@pytest.mark.parametrize("bound", [1, 256])
def test_value_list_is_inlined_or_beyond_the_bound_joined(spark, monkeypatch, bound):
    monkeypatch.setattr(joins, "MAX_INLINED_VALUES", bound)
    wanted = frame(spark, [(2,), (2,), (3,), (None,)], "n bigint")
    kept = joins.filter_by_values(spark.range(5), "id", wanted)
    assert_rows(kept, [(2,), (3,)])
    assert ("Join" in get_physical_plan(kept)) == (bound == 1)


def test_first_row_per_key_is_picked_before_the_shuffle(spark):
    plan = get_physical_plan(
        keep_first(spark.range(99).selectExpr("id % 3 AS key", "id"), ["key"], ["id"])
    )
    assert "row_number(), 1, Partial" in plan


def test_extraction_shuffles_no_more_for_more_fields(spark, sample_dir, as_if_large):
    graph = read_graph(spark, sample_dir)
    few, many = (
        get_physical_plan(extract(graph, presets.CZECHIA, RUN_TIME, fields))
        for fields in (["name"], None)
    )
    assert few.count(") Exchange") == many.count(") Exchange")
    assert "P2044" not in few and "PushedFilters: [In(p, [" in many


def test_only_an_undivided_table_has_its_hierarchies_set_apart(
    spark, sample_dir, monkeypatch
):
    graph = read_graph(spark, sample_dir)
    with work_of(spark) as work:
        expected = collect_rows(extract(graph, presets.CZECHIA, RUN_TIME))
    assert work.rows_read < 5 * graph.triples.count()

    divided = scratch.materialize(graph.triples, partition_by=["p"]).select(
        "s", "p", "o"
    )
    monkeypatch.delattr(inheritance, "materialize")
    assert_rows(
        extract(graph._replace(triples=divided), presets.CZECHIA, RUN_TIME), expected
    )


def test_a_small_country_s_records_need_one_shuffle(spark, sample_dir):
    records = extract(read_graph(spark, sample_dir), presets.CZECHIA, RUN_TIME)
    assert get_physical_plan(records).count("hashpartitioning(s#") == 1


@pytest.mark.parametrize(("levels", "traversed"), [(16, "abc"), (2, "abcy")])
def test_the_walk_up_keeps_to_the_start_s_own_containers(
    spark, monkeypatch, levels, traversed
):
    monkeypatch.setattr(traversal, "MAX_WALK_LEVELS", levels)
    edges = frame(
        spark, [(s, "P131", o) for s, o in "sa ab bc ca xy yz".split()], "triples"
    )
    above = traversal.ancestor_edges(
        edges, sizing.measure(frame(spark, [("s",)], "s string"))
    )
    assert_rows(above.select("s"), zip(traversed))


def test_bodies_are_parsed_once_and_not_shuffled(spark, sample_dir):
    plan = get_physical_plan(responses.stage_counts(spark, sample_dir))
    steps = plan.split("\n\n")
    assert sum("from_json" in step for step in steps) == 1
    assert not any("body_text" in step for step in steps if ") Exchange" in step)


def test_profile_reads_only_its_columns(spark, sample_dir):
    assert "website" not in get_physical_plan(
        publishing.numeric_summary(spark, sample_dir)
    )


def make_stub_session(master, setting):
    """Just enough of a session to ask where its intermediate results would go."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    conf = SimpleNamespace(get=lambda key, default: setting)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_its_shared_folder_and_never_a_local_one():
    assert scratch.new_scratch_path(
        make_stub_session("yarn", "hdfs:///a"), "x"
    ).startswith("hdfs:///a/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(StorageError, match=scratch.SHARED_FOLDER_SETTING):
            scratch.new_scratch_path(make_stub_session(master, None), "x")
