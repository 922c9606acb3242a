"""Tests for SimHash fingerprints, the embedding's lower bound, and the grid join against brute force."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from placeloom.llm.components import connected_components
from placeloom.llm.simhash import (
    drop_near_duplicates,
    embed_fingerprint,
    find_near_duplicates,
    grid_masks,
    cluster_fingerprints,
)
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, make_documents, prose


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def random_walk_fingerprints(seed: int) -> set[int]:
    """Generate chains of fingerprints a few bit flips apart, plus a dense cluster around zero."""
    rng, values = random.Random(seed), [0, 2**64 - 1]

    def flip_random_bits(value: int, max_flips: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    for _ in range(500):
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else flip_random_bits(values[-1], 4)
        )
    return set(map(signed, values + [flip_random_bits(0, 6) for _ in range(250)]))


def collect_groups(components_df) -> list[list[int]]:
    groups = defaultdict(list)
    for node, root in collect_rows(components_df):
        groups[root].append(node)
    assert all(root == min(nodes) for root, nodes in groups.items())
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("bits", [2, 4, 16])
def test_embedding_preserves_manhattan_distance_of_segment_popcounts(spark, bits):
    fingerprints_df = frame(
        spark,
        [(value,) for value in sorted(random_walk_fingerprints(0))[::12]],
        "value bigint",
    )
    embedded = collect_rows(
        fingerprints_df.select("value", embed_fingerprint(col("value"), bits))
    )
    for (a, point_a), (b, point_b) in combinations(embedded, 2):
        counts = [
            [((v >> offset) % 2**bits).bit_count() for v in (a, b)]
            for offset in range(0, 64, bits)
        ]
        assert (
            hamming_distance(point_a, point_b)
            == sum(abs(x - y) for x, y in counts)
            <= hamming_distance(a, b)
        )


@pytest.mark.parametrize("points", [10, 10**8, 10**10])
def test_any_three_axes_are_excluded_by_some_grid_mask(points):
    masks = grid_masks(points, 3, 2)
    assert len(masks) <= 56
    for axes in combinations(range(32), 3):
        changed_bits = sum(3 << 2 * axis for axis in axes)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    "settings",
    [
        {"max_distance": 3},
        {"max_distance": 3, "tile_points": 8},
        {"max_distance": 2, "segment_bits": 8, "tile_points": 40},
        {"max_distance": 4, "segment_bits": 16, "tile_points": 200},
    ],
    ids=str,
)
def test_clusters_match_brute_force(spark, settings):
    fingerprints = random_walk_fingerprints(1)
    max_distance = settings["max_distance"]
    clusters_df = cluster_fingerprints(
        frame(spark, zip(fingerprints), "fingerprint bigint"), **settings
    )
    expected = brute_force.components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= max_distance
    )
    assert collect_groups(clusters_df) == sorted(
        sorted(group) for group in expected if len(group) > 1
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, as_if_large):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2_000, leaf) for leaf in range(1_000, 2_000)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (5_000, 5_000)]
    result = connected_components(frame(spark, edges, "a bigint, b bigint"))
    assert collect_groups(result) == [
        [-3, -2, -1],
        list(range(300)),
        list(range(1_000, 2_001)),
    ]


def test_near_duplicates_match_brute_force(spark, as_if_large):
    original = prose(8, 300)
    rows = [(100 + i, f"{original} {prose(i, i % 25)}") for i in range(150)]
    rows += [
        (20, LONG_TEXT.upper()[40:]),
        (21, "One"),
        (22, "one"),
        (23, "one two"),
        *EDGE_CASE_ROWS,
    ]
    result = find_near_duplicates(make_documents(spark, rows))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    assert_rows(
        result.select("doc_id", fingerprint_hex, "component_id"),
        brute_force.near_duplicate_groups(rows),
    )


def test_deduplication_keeps_first_document_per_cluster(spark):
    rows = [
        (7, "a b c"),
        (3, "A  B C"),
        (3, "A  B C"),
        (None, "a b\nc"),
        (9, ""),
        (None, "alone"),
    ]
    expected = [(3, "A  B C"), (9, ""), (None, "alone")]
    assert_rows(drop_near_duplicates(make_documents(spark, rows)), expected)
