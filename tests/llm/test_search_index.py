"""Tests that searching a persisted index matches exhaustive scoring."""

import random

import pytest
from pyspark.sql.functions import lit

from placeloom.errors import SpecError, StorageError
from placeloom.llm.search_index import IndexLayout, SearchIndex
from tests.crashes import crash_before_commit
from tests.helpers import assert_rows, frame
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, make_documents, prose

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("layout", [IndexLayout(), IndexLayout(300, 200, 2)], ids=str)
def test_persisted_index_ranking_matches_brute_force(spark, tmp_path, layout):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(40) for _ in range(40 // (n + 1))]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(300)]
    rows = list(enumerate(texts + [texts[0]] * 150))
    SearchIndex(spark, str(tmp_path)).build(make_documents(spark, rows), layout=layout)
    items = [
        (0, texts[0]),
        *enumerate(["W0", "w1 w1, w39", "w2-W3 unseen", "unseen"] * 2, start=1),
    ]
    reopened = SearchIndex(spark, str(tmp_path))
    result = reopened.search(
        frame(spark, items, ITEMS_SCHEMA), top=7, batch_bytes=layout.summary_bytes
    )
    assert_rows(result, brute_force.ranked(rows, items, top=7))


def test_handles_edge_case_documents_and_queries(spark, tmp_path):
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
        for name in ("rank", "score", "blocks", "term", "length")
    ]
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        make_documents(spark, EDGE_CASE_ROWS).select("*", *extra_cols),
        layout=IndexLayout(text_bytes=2000),
    )
    result = index.search(frame(spark, items, ITEMS_SCHEMA).select("*", *extra_cols))
    assert_rows(result, brute_force.ranked(EDGE_CASE_ROWS, items))


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(None, "a"), (2, None)], [(1, "a")])],
)
def test_returns_no_rows_without_searchable_documents_or_queries(
    spark, tmp_path, rows, items
):
    index = SearchIndex(spark, str(tmp_path))
    index.build(make_documents(spark, rows))
    assert_rows(index.search(frame(spark, items, ITEMS_SCHEMA)), [])


def test_search_uses_latest_committed_build(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path / "index"))
    queries = frame(spark, [(1, "a")], ITEMS_SCHEMA)
    with pytest.raises(StorageError, match="no corpus"):
        index.search(queries)
    for doc_id in (1, 2):
        index.build(make_documents(spark, [(doc_id, "a")]))
    with crash_before_commit("index/"):
        index.build(make_documents(spark, [(3, "a")]))
    assert_rows(index.search(queries).select("doc_id"), [(2,)])


def test_rejects_invalid_layout():
    with pytest.raises(SpecError):
        IndexLayout(block_documents=0)
