"""Interval labels and range aggregates against plain searches and loops."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placeloom.analysis.class_counts import class_instance_counts
from placeloom.operators import ranges
from placeloom.operators.euler_tour import euler_tour
from placeloom.operators.reachability import label_hierarchy
from tests.helpers import assert_rows, frame
from tests.test_traversal import reference_ancestors, random_graphs
from tests.work import work_of


def make_random_dag(seed: int, size: int = 150) -> list[tuple]:
    """A hierarchy without cycles in which many classes have several, mostly near, parents."""
    draw = random.Random(seed)
    return [
        (f"D{low}", "P279", f"D{max(low - draw.choice([1, 2, 3, 40]), 0)}")
        for low in range(1, size)
        for _ in range(draw.choice([1, 1, 2, 3]))
    ]


def random_subclass_triples(seed: int) -> list[tuple]:
    return [(p + s, "P279", p + o) for s, p, o in random_graphs(seed, count=25)]


def test_ranges_and_positions_meet_as_a_loop_would_pair_them(spark, monkeypatch):
    monkeypatch.setattr(ranges, "_CHUNK_LEVEL", 2)
    draw = random.Random(1)
    spans = [
        (start, end, draw.randrange(999)) for end in range(35) for start in range(end)
    ]
    points = [(draw.randrange(34), draw.randrange(999)) for _ in range(40)]
    table = frame(spark, spans, "start bigint, end bigint, value int")
    sums = ranges.aggregate_over_ranges(
        frame(spark, points, "_position bigint, value int"), table, F.sum, 34
    )
    inside = {
        (a, b): [value for at, value in points if a <= at < b] for a, b, _ in spans
    }
    assert_rows(
        sums, [(*span, sum(values)) for span, values in inside.items() if values]
    )

    keyed = table.withColumn("key", col("value") % 50)
    least = {}
    for start, end, value in sorted(spans, key=lambda span: -span[2]):
        least |= {(value % 50, at): value for at in range(start, end)}
    found = ranges.min_at_positions(keyed, ["key"], "start", "end")
    assert_rows(found, [(*place, value) for place, value in least.items()])


def test_the_next_value_is_found_across_stretches(spark):
    numbers = sorted(random.Random(2).sample(range(-200, 200), 90))
    rows = frame(
        spark,
        [(key, at) for key in ("a", None) for at in numbers],
        "key string, at int",
    )
    pairs = list(zip(numbers, [*numbers[1:], None]))
    expected = [(key, *pair) for key in ("a", None) for pair in pairs]
    assert_rows(ranges.with_next_value(rows, ["key"], "at", "next", bits=3), expected)


def test_a_tour_nests_every_subtree_in_its_parent_s(spark):
    draw = random.Random(3)
    parents = {
        n: draw.choice([None, 0, *range(n - 3, n)]) if n > 2 else None
        for n in range(300)
    }
    rows = [(node, parent, node % 7 == 0) for node, parent in parents.items()]
    tour = euler_tour(frame(spark, rows, "node int, parent int, is_fork boolean"))
    found = {row.node: row for row in tour.frame.collect()}
    assert sorted(row.enter for row in found.values()) == list(range(300))
    for node, row in found.items():
        path = [node]
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
        assert {
            it.node for it in found.values() if it.enter <= row.enter < it.leave
        } == set(path)
        assert row.parent == (found[path[1]].enter if path[1:] else -1)
        assert row.fork == next(
            (found[above].enter for above in path if above % 7 == 0), None
        )


def test_labels_answer_every_pair_of_diamonds_and_cycles(spark):
    edges = make_random_dag(1) + random_subclass_triples(1)
    above = {
        node: set(hops) for (_, node), hops in reference_ancestors(edges).items()
    } | {"new": {"new"}}
    pairs = [(low, high, high in above[low]) for low in above for high in above]
    labels = label_hierarchy(frame(spark, edges, "triples"))
    asked = frame(spark, [pair[:2] for pair in pairs], "s string, o string")
    assert_rows(labels.with_reach(asked), pairs)


@pytest.mark.parametrize("is_large", [False, True])
def test_counts_under_diamonds_and_cycles(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    draw = random.Random(4)
    edges = make_random_dag(2 + is_large) + random_subclass_triples(2 + is_large)
    above = {
        node: set(hops) for (_, node), hops in reference_ancestors(edges).items()
    } | {"lone": {"lone"}}
    classes = [
        draw.sample(sorted(above), draw.choice([1, 1, 2, 5])) for _ in range(900)
    ]
    classes += [["lone"], ["lone", "D9"]]
    instances = [
        (f"D{at}", "P31", name) for at, names in enumerate(classes) for name in names
    ]
    reached = [set().union(*map(above.get, names)) for names in classes]
    counts = [
        (
            name,
            *[
                sum(name in it for it in group)
                for group in (classes, reached, above.values())
            ],
        )
        for name in above
    ]
    found = class_instance_counts(frame(spark, (edges + instances) * 2, "triples"))
    assert_rows(found, [(*row[:3], row[3] - 1) for row in counts])


def test_a_chain_of_twenty_thousand_classes_is_counted_without_its_pairs(spark):
    size = 20_000
    chain = spark.range(1, size).selectExpr(
        "'C' || id AS s", "'P279' AS p", "'C' || (id - 1) AS o"
    )
    classes = f"explode(array('C' || id, 'C' || ({size - 1} - id)))"
    entities = spark.range(size).selectExpr("'E' || id", "'P31'", classes)
    expected = [
        (f"C{at}", 2, min(size, 2 * (size - at)), size - 1 - at) for at in range(size)
    ]
    with work_of(spark) as work:
        assert_rows(class_instance_counts(chain.union(entities)), expected)
    assert work.rows_shuffled + work.rows_written < 15 * size * size.bit_length()


def test_a_ladder_needs_one_exit_per_rung(spark):
    rails = [
        (f"{rail}{n}", "P279", f"{rail}{n - 1}") for rail in "AB" for n in range(1, 200)
    ]
    rungs = [
        (f"{low}{n}", "P279", f"B{n}") for low in ("A", "leaf") for n in range(1, 200)
    ]
    assert (
        label_hierarchy(frame(spark, rails + rungs, "triples")).exits.frame.count()
        <= 200
    )


def test_no_classes_give_no_counts(spark):
    assert_rows(class_instance_counts(frame(spark, [], "triples")), [])
