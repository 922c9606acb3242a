"""Tests for graph traversals against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise, permutations
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.operators import traversal
from placeloom.operators.cycles import find_cycles
from tests.helpers import assert_rows, frame

SEEDS_SCHEMA = "p string, node string, mark string"


def reference_ancestors(edges):
    """Return the minimum hop count to every reachable node, keyed by property and start node."""
    parents = defaultdict(set)
    for s, p, o in edges:
        parents[p, s].add(o)
    ancestors = {}
    for p, start in {(p, node) for s, p, o in edges for node in (s, o)}:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for parent in parents[p, node] - hops.keys():
                hops[parent] = hops[node] + 1
                queue.append(parent)
        ancestors[p, start] = hops
    return ancestors


def random_graphs(seed, count=40):
    """Generate edges for small random graphs of varying density, one graph per property."""
    rng = random.Random(seed)
    return [
        (f"Q{rng.randrange(size)}", f"P{size}", f"Q{rng.randrange(size)}")
        for size in range(1, count)
        for _ in range(int(size * rng.uniform(0.8, 2)) + 1)
    ]


def make_chain_edges(length, property_id="P1"):
    return [
        (f"Q{child}", property_id, f"Q{parent}")
        for child, parent in pairwise(range(length, -1, -1))
    ]


NODES = st.sampled_from([f"Q{number}" for number in range(8)])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(NODES, st.sampled_from(["P1", "P2"]), NODES), max_size=30))
def test_transitive_closure_matches_bfs(spark, edges):
    expected = [
        (*key, *pair)
        for key, hops in reference_ancestors(edges).items()
        for pair in hops.items()
    ]
    assert_rows(traversal.transitive_closure(frame(spark, edges, "triples")), expected)


@pytest.mark.parametrize(
    "growth", [0, 1, 2, 1000], ids=["never", "chains", "at_first", "always"]
)
@pytest.mark.parametrize(
    "preference", [traversal.NEAREST_VALUE, traversal.SMALLEST_VALUE]
)
def test_selects_preferred_seed_regardless_of_path_doubling_limit(
    spark, monkeypatch, growth, preference
):
    monkeypatch.setattr(traversal, "FEW_JUMPS", 0)
    monkeypatch.setattr(traversal, "MAX_JUMP_GROWTH", growth)
    edges = random_graphs(seed=1) + make_chain_edges(12, "P0")
    ancestors = reference_ancestors(edges)
    seeds = [
        (p, node, "m", node) for p, node in ancestors if node in ("Q0", "Q11", "Q23")
    ]
    expected = []
    for (p, node), hops in ancestors.items():
        candidates = [
            {"hops": hops[seed], "value": seed}
            for seed in hops.keys() & {"Q0", "Q11", "Q23"}
        ]
        if candidates:
            expected.append(
                (p, node, "m", *min([c[key] for key in preference] for c in candidates))
            )
    result_df = traversal.reachable_marks(
        frame(spark, edges, "triples"),
        frame(spark, seeds, f"{SEEDS_SCHEMA}, value string"),
        preference,
    )
    assert_rows(result_df.select("p", "node", "mark", *preference), expected)


@pytest.mark.parametrize("growth", [1, 3])
def test_transitive_closure_matches_bfs_with_limited_path_doubling(
    spark, monkeypatch, as_if_large, growth
):
    monkeypatch.setattr(traversal, "FEW_JUMPS", 0)
    monkeypatch.setattr(traversal, "MAX_JUMP_GROWTH", growth)
    edges = random_graphs(seed=growth, count=25)
    expected = [
        (*key, *pair)
        for key, hops in reference_ancestors(edges).items()
        for pair in hops.items()
    ]
    assert_rows(traversal.transitive_closure(frame(spark, edges, "triples")), expected)


def propagate_with_row_counts(spark, edges, seeds):
    """Propagate the seeds and return the result with the row count materialized per iteration."""
    row_counts = []
    original_save = traversal.save_measured

    def save_and_record_count(*args, **metrics):
        materialized = original_save(*args, **metrics)
        row_counts.append(materialized.rows)
        return materialized

    with mock.patch.object(traversal, "save_measured", save_and_record_count):
        result = traversal.spread(
            frame(spark, edges, "triples"), frame(spark, seeds, SEEDS_SCHEMA)
        )
    return result.frame.select("node", "hops"), row_counts


def test_deep_chain_converges_in_logarithmic_iterations(spark):
    result_df, row_counts = propagate_with_row_counts(
        spark, make_chain_edges(3000), [("P1", "Q0", "m")]
    )
    assert_rows(result_df, [(f"Q{depth}", depth) for depth in range(3001)])
    assert len(row_counts) <= 13


def test_hub_node_does_not_cross_join_children_and_parents(spark):
    spokes = range(traversal.FEW_JUMPS)
    edges = [(f"Q{n}", "P1", "hub") for n in spokes] + [
        ("hub", "P1", f"R{n}") for n in spokes
    ]
    result_df, row_counts = propagate_with_row_counts(spark, edges, [("P1", "R0", "m")])
    assert_rows(result_df, [("R0", 0), ("hub", 1), *[(f"Q{n}", 2) for n in spokes]])
    assert max(row_counts) <= len(edges) + result_df.count()


def test_clique_does_not_slow_convergence_of_deep_chain_or_cycle(spark):
    clique_edges = [
        (f"T{src}", "P1", f"T{dst}") for src, dst in permutations(range(140), 2)
    ]
    cycle_edges = [(f"R{number}", "P1", f"R{(number - 1) % 7}") for number in range(7)]
    edges = [
        *make_chain_edges(1000),
        *clique_edges,
        *cycle_edges,
        ("Q0", "P1", "T1"),
        ("R0", "P1", "Q1000"),
    ]
    result_df, row_counts = propagate_with_row_counts(spark, edges, [("P1", "T0", "m")])
    expected = [(f"T{number}", min(number, 1)) for number in range(140)]
    expected += [(f"Q{depth}", depth + 2) for depth in range(1001)]
    assert_rows(
        result_df, expected + [(f"R{number}", 1003 + number) for number in range(7)]
    )
    assert len(row_counts) <= 30


def test_seed_is_its_own_ancestor_only_in_a_cycle(spark):
    edges_df = frame(
        spark, [(src, "P1", dst) for src, dst in ("aa", "bc", "cb", "ed")], "triples"
    )
    seeds_df = frame(spark, [("P1", node, node) for node in "abd"], SEEDS_SCHEMA)
    expected = [("a", "a", 1), ("b", "b", 2), ("c", "b", 1), ("e", "d", 1)]
    assert_rows(
        traversal.ancestor_marks(edges_df, seeds_df).select("node", "mark", "hops"),
        expected,
    )


def test_find_cycles_matches_reference_on_random_graphs(spark):
    edges = random_graphs(seed=2)
    ancestors = reference_ancestors(edges)
    expected = []
    for (p, node), hops in ancestors.items():
        component = [other for other in hops if node in ancestors[p, other]]
        if len(component) > 1 or (node, p, node) in edges:
            expected.append((p, node, min(component), len(component)))
    assert_rows(find_cycles(frame(spark, edges, "triples")), expected)


def test_long_cycle_forms_one_component_excluding_attached_nodes(spark):
    edges = [
        *make_chain_edges(499),
        ("Q0", "P1", "Q499"),
        ("in", "P1", "Q7"),
        ("Q7", "P1", "out"),
    ]
    expected = [("P1", f"Q{number}", "Q0", 500) for number in range(500)]
    assert_rows(find_cycles(frame(spark, edges, "triples")), expected)
