"""Tests for relative Lempel-Ziv parsing and substring deduplication against brute-force n-gram lookups."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_extract_all

from placeloom.llm.postings import Postings
from placeloom.llm.rlz import ReferenceBlock
from placeloom.llm.substring_dedup import remove_repeated_passages
from placeloom.llm.words import WHITESPACE_WORD_PATTERN
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    collect_ordered_by_id,
    make_documents,
    make_numbered_documents,
    prose,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def assert_matches_brute_force(spark, rows, window_words=13, **settings):
    result = remove_repeated_passages(
        make_documents(spark, rows), window_words=window_words, **settings
    )
    kept_words = regexp_extract_all("kept_text", lit(WHITESPACE_WORD_PATTERN), 0)
    expected = brute_force.remove_repeated_ngrams(rows, window_words)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(result.select("doc_id", "n_words", "n_removed", kept_words), expected)


@settings(max_examples=500, deadline=None)
@given(WORDS, WORDS, st.integers(1, 6))
def test_factors_and_boundary_checks_cover_exactly_the_shared_windows(
    reference, words, window
):
    reference_ngrams = set(brute_force.ngrams(reference, window))
    expected_starts = [
        i
        for i, ngram in enumerate(brute_force.ngrams(words, window))
        if ngram in reference_ngrams
    ]
    spans = ReferenceBlock(reference).copied_windows(words, window)
    assert [start for span in spans for start in range(*span)] == expected_starts


def test_finds_window_spanning_factor_boundary():
    reference = ReferenceBlock(b"a b c x b c d e".split())
    assert reference.copied_windows(b"a b c d e".split(), 4) == [(1, 2)]


def test_postings_are_deduplicated_and_grouped_by_first_occurrence():
    sorted_postings, first_indices = Postings(
        *np.array([[7, 2, 0], [3, 9, 1], [7, 1, 5], [7, 2, 0]]).T
    ).grouped()
    assert np.array(sorted_postings).T.tolist() == [[3, 9, 1], [7, 1, 5], [7, 2, 0]]
    assert first_indices.tolist() == [0, 1, 1]


@pytest.mark.parametrize(
    ("window", "block", "letters"), [(13, 7, "ab"), (4, 1, "abcdef")]
)
def test_removes_random_repeats_across_block_boundaries(spark, window, block, letters):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(60)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, block_windows=block
    )


def test_row_with_same_id_and_anchor_does_not_mask_original(spark):
    colliding_text = " ".join(f"a{n} p q b{n} q r c{n}" for n in range(30))
    original = " ".join([*[f"w{n}" for n in range(500)], "p q r"])
    dfs = make_documents(spark, [(1, original)], 1), make_documents(
        spark, [(1, colliding_text), (2, "p q r")], 1
    )
    result = remove_repeated_passages(dfs[0].union(dfs[1]), window_words=3)
    assert_rows(result.select("doc_id", "n_removed"), [(1, 0), (1, 0), (2, 3)])


def test_single_word_window(spark):
    assert_matches_brute_force(spark, [(3, "a b c"), (1, "b"), (2, "d b d")], 1)


def test_handles_edge_cases_and_high_frequency_passage(spark, as_if_large):
    passage = prose(7, 55)
    rows = [
        (20 + n, f"{prose(100 + n, 20)} {'' if n % 3 else passage} end")
        for n in range(600)
    ]
    rows += [(15, LONG_TEXT[50_000:-9]), (16, "again " * 12), (17, "again " * 13)]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS)


def test_matches_windows_against_original_text_and_preserves_whitespace(spark):
    texts = ["a b c", " x\ta  b\nc\n\ny ", "b c y", "A b c", "p q r p q r"]
    result = remove_repeated_passages(
        make_numbered_documents(spark, texts), window_words=3
    ).cache()
    assert collect_ordered_by_id(result, "kept_text") == [
        "a b c",
        " x\ty ",
        "",
        "A b c",
        "p q r p q r",
    ]
    assert collect_ordered_by_id(result, "removed_spans") == [
        [],
        [(1, 4)],
        [(0, 3)],
        [],
        [],
    ]
    result.unpersist()
