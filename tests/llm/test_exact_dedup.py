"""Test tree-merge deduplication against brute-force grouping for several tree shapes."""

import random

import numpy as np
import pytest

from placeloom.llm import exact_dedup
from placeloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, make_documents


@pytest.mark.parametrize(("fan_in", "run_entries"), [(8, 250_000), (2, 60), (5, 10)])
def test_duplicate_groups_match_brute_force(spark, as_if_large, fan_in, run_entries):
    rng = random.Random(fan_in)
    separators = ["", " ", "\t\n", " ", "\x0b\x0c\r"]
    texts = [
        f"te{rng.choice(separators)}xt {rng.randrange(300) * (i % 3)}"
        for i in range(900)
    ]
    rows = [*zip(rng.sample(range(-500, 5_000), 900), texts), (6_000, LONG_TEXT + "!")]
    rows += EDGE_CASE_ROWS
    result_df = find_exact_duplicates(
        make_documents(spark, rows, 7), fan_in=fan_in, run_entries=run_entries
    )
    assert_rows(result_df.drop("row_key"), brute_force.exact_duplicate_groups(rows))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "éa"),
        (3, "é a"),
        (2, "é\ta"),
        (None, " éa"),
        (4, "Éa"),
        (5, "b"),
        (5, "b"),
    ]
    assert_rows(
        drop_exact_duplicates(make_documents(spark, rows)),
        [(2, "é\ta"), (4, "Éa"), (5, "b")],
    )


def test_sha256_collisions_merge_only_when_verification_bytes_match():
    entries = np.zeros(3, exact_dedup._ENTRY_DTYPE)
    entries["digest"] = [
        bytes(32) + check_byte * 12 for check_byte in (b"a", b"b", b"a")
    ]
    entries["id"], entries["copies"] = [5, 1, 3], 1
    merged = exact_dedup._merge_runs(entries)
    assert merged[["id", "copies"]].tolist() == [(3, 2), (1, 1)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_deduplicates_identical_rows_with_and_without_broadcast(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    rows = (
        [(1, "a")] * 50
        + [(2, "a")] * 3
        + [(2, "b"), (3, "c"), (None, "d"), (None, "d")]
    )
    deduplicated_df = drop_exact_duplicates(make_documents(spark, rows))
    assert_rows(deduplicated_df, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])


def test_avoids_shuffling_texts_when_duplicates_are_few(spark):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "string(id % 90) AS text")
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert_rows(deduplicated_df, [(i, str(i)) for i in range(90)])
