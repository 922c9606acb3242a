"""Tests for the trigram queries and index used in secret scanning. All test data is synthetic."""

import random
import re

import pytest
from placeloom.llm.trigrams import MATCH_ALL, Query, build_index, search, trigram_query
from tests.helpers import collect_rows
from tests.llm.corpora import LONG_TEXT, make_documents, make_numbered_documents


def satisfies(text: str, term: Query | str) -> bool:
    if isinstance(term, str):
        return term in re.sub(r"[^\x00-\x7F]", " ", text).lower()
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


def to_span_tuples(secrets: list) -> list[tuple]:
    return [(span.kind, span.start, span.end) for span in secrets]


@pytest.mark.parametrize(
    "pattern", ["[0-9]+", "abc|x", "(abc)?", r"\p{L}abc", "[a[b]]cd"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_index_contains_all_document_trigrams(spark):
    rows = [(0, "ABcé d"), (63, "abc"), (64, "ab"), (-1, LONG_TEXT[:9_000]), (5, None)]
    postings = {
        (trigram, 64 * block + bit)
        for trigram, block, bitmap in collect_rows(
            build_index(make_documents(spark, rows))
        )
        for bit in range(64)
        if bitmap >> bit & 1
    }
    texts = {doc_id: (text or "").replace("é", " ").lower() for doc_id, text in rows}
    assert postings == {
        (text[i : i + 3], doc_id)
        for doc_id, text in texts.items()
        for i in range(len(text) - 2)
    }


def test_search_intersects_and_unions_postings(spark):
    index = build_index(
        make_numbered_documents(spark, ["abc", "bcd", "abc bcd", "xyz", "none"])
    )
    result = search(index, [trigram_query("abcd"), trigram_query("abcd|xyz")])
    assert collect_rows(result) == [(0, [0b00100, 0b01100])]
