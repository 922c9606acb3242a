"""Tests that blocked search matches exhaustive scoring while pruning most documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from placeloom.errors import SpecError
from placeloom.llm.blocked_index import BlockedIndex, TopK, Query, SparseVectors
from placeloom.llm.search import Bm25, rank_documents
from tests.helpers import assert_rows, frame
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, make_documents, prose

ITEMS_SCHEMA = "item_id bigint, text string"


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(dense)
    offsets = np.searchsorted(rows, np.arange(len(dense) + 1))
    return SparseVectors(
        np.arange(len(dense))[::-1], offsets, terms, dense[rows, terms]
    )


def make_topic_vectors(seed: int, max_weight: int) -> np.ndarray:
    """Generate document vectors that share term 0 and otherwise use terms from one of 30 topics."""
    rng = np.random.default_rng(seed)
    topic_mask = np.arange(600) % 30 == rng.integers(30, size=(1500, 1))
    dense = rng.integers(1, max_weight + 1, topic_mask.shape) * (
        rng.random(topic_mask.shape) < 0.5
    )
    return np.column_stack([np.ones(len(dense), np.int64), dense * topic_mask])


@pytest.mark.parametrize("highest", [2, 999_999])
@pytest.mark.parametrize(
    ("block_size", "summary_bytes"), [(1, 1 << 26), (8, 1 << 26), (8, 20_000)]
)
def test_block_pruning_preserves_top_k(highest, block_size, summary_bytes):
    dense = make_topic_vectors(1, highest)
    rng = np.random.default_rng(2)
    vectors = to_sparse_vectors(dense)
    index = BlockedIndex(vectors, block_size, summary_bytes)
    for num_terms in (1, 2, 5, 40, 601) * 4:
        terms = np.sort(rng.choice(dense.shape[1], num_terms, replace=False))
        query = Query(terms, rng.integers(1, 4, num_terms))
        top_k = TopK(10)
        index.search(query, top_k)
        scores = dense[:, terms] @ query.weights
        expected = sorted(zip(-scores[scores > 0], vectors.ids[scores > 0]))[:10]
        assert list(zip(-top_k.scores, top_k.ids)) == expected


def test_block_summaries_prune_most_candidates():
    dense = make_topic_vectors(3, 1000)
    query = Query(np.array([0, *range(1, 601, 30)]), np.ones(21, np.int64))
    assert (
        BlockedIndex(to_sparse_vectors(dense), 8).search(query, TopK(5))
        < len(dense) / 20
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_documents": 2, "segment_postings": 150, "batch_bytes": 400}],
    ids=str,
)
def test_ranking_matches_brute_force(spark, sizes):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(40) for _ in range(40 // (n + 1))]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(300)]
    rows = list(enumerate(texts + [texts[0]] * 150))
    items = [
        (0, texts[0]),
        *enumerate(["W0", "w1 w1, w39", "w2-W3 unseen", "unseen"] * 2, start=1),
    ]
    result = rank_documents(
        make_documents(spark, rows), frame(spark, items, ITEMS_SCHEMA), top=7, **sizes
    )
    assert_rows(result, brute_force.ranked(rows, items, top=7))


def test_handles_edge_case_documents_and_queries(spark):
    items = [
        (1, None),
        (2, ""),
        (3, LONG_TEXT),
        (4, "İSTANBUL k"),
        (None, prose(3, 60)),
    ]
    items += [
        (5, prose(2, 60)),
        (5, prose(2, 60)),
        (5, prose(5, 60)),
        (6, "x" * 30_000),
    ]
    extra_cols = [
        lit("other").alias(name)
        for name in ("rank", "score", "query", "terms", "length")
    ]
    docs = make_documents(spark, EDGE_CASE_ROWS).select(
        "*", *extra_cols, lit(0).alias("item_id")
    )
    queries = frame(spark, items, ITEMS_SCHEMA).select(
        "*", *extra_cols, lit(0).alias("doc_id")
    )
    assert_rows(
        rank_documents(docs, queries), brute_force.ranked(EDGE_CASE_ROWS, items)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(None, None)], [(None, None)])],
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(spark, rows, items):
    result = rank_documents(
        make_documents(spark, rows), frame(spark, items, ITEMS_SCHEMA)
    )
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert_rows(result, [])


def test_rejects_invalid_settings(spark):
    with pytest.raises(SpecError):
        Bm25(b_hundredths=101)
    with pytest.raises(SpecError):
        rank_documents(make_documents(spark, []), frame(spark, [], ITEMS_SCHEMA), top=0)
