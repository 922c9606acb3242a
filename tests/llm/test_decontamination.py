"""Test benchmark matches against brute-force n-gram lookups, and their original-text offsets."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from placeloom.llm.automaton import WordAutomaton
from placeloom.llm.decontamination import automaton_budget, find_contamination
from tests.helpers import assert_rows, frame
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    collect_ordered_by_id,
    make_documents,
    make_numbered_documents,
    prose,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=12),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_automaton_finds_nested_and_overlapping_patterns_across_lanes(patterns, phrase):
    text = phrase * 11
    word_ids = np.array(
        [word_id for pattern in patterns for word_id in pattern], np.int32
    )
    automaton = WordAutomaton(word_ids, np.array(list(map(len, patterns)), np.int32))
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, automaton.accepting.tolist())
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(
        map(tuple, automaton.find(np.array(text, np.int32)).tolist())
    ) == sorted(expected)


def test_edge_keys_do_not_collide_when_states_times_words_exceeds_32_bits():
    word_ids = np.arange(1, 300_001, dtype=np.int32)
    matches = WordAutomaton(word_ids, np.full(100_000, 3, np.int32)).find(word_ids)
    assert matches[:, :2].tolist() == [
        [start, start + 3] for start in range(0, 300_000, 3)
    ]


@pytest.mark.parametrize(
    "limit", [{}, {"automaton_bytes": 9_000}], ids=["one", "several"]
)
def test_hits_match_brute_force_with_any_number_of_automata(spark, limit):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "ab\n", "aB_"], k=n_words))

    items = [(i, generate_text(rng.choice([6, 12, 13, 14, 25]))) for i in range(5, 25)]
    items += [
        (1, None),
        (2, "..."),
        (3, LONG_TEXT[-300:]),
        (3, prose(3, 60)),
        (None, prose(5, 60)),
    ]
    items += [(4, "İstanbul ẞ"), (26, "istanbul"), (27, "ß"), items[0]]
    rows = [
        (20 + i, generate_text(rng.randint(0, 300))) for i in range(80)
    ] + EDGE_CASE_ROWS

    result_df = find_contamination(
        make_documents(spark, rows), frame(spark, items, ITEMS_SCHEMA), **limit
    )
    assert_rows(
        result_df.drop("text", "hit_spans"),
        brute_force.compute_ngram_overlap(rows, items),
    )


def test_span_offsets_refer_to_original_text(spark):
    items_df = frame(
        spark, [(1, "What is 2 + 2?", "It is four")], "item_id int, q string, a string"
    )
    text = "🙂é, WHAT  is 2+2 ?! Well… it_is\nfour. 2 it is"
    result_df = find_contamination(
        make_numbered_documents(spark, [text]), items_df, item_text_columns=["q", "a"]
    )
    [spans] = collect_ordered_by_id(result_df, "hit_spans")
    assert [text[span.start : span.end] for span in spans] == [
        "WHAT  is 2+2",
        "it_is\nfour",
    ]
    assert [(span.first_word, span.end_word) for span in spans] == [(1, 5), (6, 9)]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = make_numbered_documents(
        spark, ["hit " + "clean " * 19, "hit " + "clean " * 20, "hits", None]
    )
    result_df = find_contamination(docs_df, frame(spark, [(1, "hit")], ITEMS_SCHEMA))
    assert collect_ordered_by_id(result_df, "contaminated") == [
        True,
        False,
        False,
        False,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_numbered_documents(spark, ["two words"]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(result_df, [(0, "two words", 2, 0, [], [], False)])


def test_joins_hits_from_multiple_automata_to_documents_without_broadcast(
    spark, as_if_large
):
    items = [(seed, prose(seed, 60)) for seed in (2, 3, 5)]
    conflicting_columns = {name: lit(7) for name in ("_digest", "_earlier")}
    docs_df = make_documents(spark, EDGE_CASE_ROWS).withColumns(conflicting_columns)
    result_df = find_contamination(
        docs_df, frame(spark, items, ITEMS_SCHEMA), automaton_bytes=6_000
    )
    passthrough_df = result_df.filter("_digest = 7 AND _earlier = 7").drop(
        *conflicting_columns
    )
    assert_rows(
        passthrough_df.drop("text", "hit_spans"),
        brute_force.compute_ngram_overlap(EDGE_CASE_ROWS, items),
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = frame(
        spark, [(0, "one"), (1, "two"), (2, "one two")], "doc_id bigint, text string"
    )
    result_df = find_contamination(
        docs_df.coalesce(1), frame(spark, [(1, "one two")], ITEMS_SCHEMA)
    )
    assert collect_ordered_by_id(result_df, "n_hit") == [0, 0, 2]


def test_automaton_build_budget_is_half_of_memory_overhead_for_4_gb_heap(spark):
    assert automaton_budget(spark) == (4096 // 10 << 20) // 8 // 2
