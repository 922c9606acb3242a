"""Exact BM25 search of a corpus for a table of queries, using geometrically blocked posting lists.

One scan converts the corpus to sparse vectors over the query terms, from which corpus statistics
are computed. Each task then indexes its own vectors one bounded segment at a time, carrying each
query's top-k across segments so that progressively more blocks are pruned by their score bounds.
Posting lists are never grouped by term, so a word that occurs in every document is not a hot key:
only per-term counts and each task's top-k documents are shuffled.

Scores are integers, so they do not depend on summation order. Given ``N`` documents with at least
one term and ``L`` terms in total, a term with document frequency ``df`` has the IDF weight
``floor(1000 ln((2N + 2) / (2df + 1)))``. For a document of length ``n`` with term frequency ``tf``,
each occurrence of the term in the query adds that weight times
``10^9 tf div (1000 tf + k1 (100 - b + b n N div L))``, where ``k1`` is in tenths and ``b`` in
hundredths.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, monotonically_increasing_id

from placeloom.errors import SpecError
from placeloom.functions.columns import quoted
from placeloom.llm.blocked_index import BlockedIndex, TopK, Query, SparseVectors
from placeloom.llm.frames import bytes_or_empty, id_as_long
from placeloom.llm.words import batch_normalized_words, folded_words
from placeloom.llm.workers import append_arrow_columns, to_list_array, slice_batch
from placeloom.operators.joins import skew_join
from placeloom.operators.ordering import top_per_group
from placeloom.storage.scratch import materialize, new_scratch_path, short_lived_scratch
from placeloom.storage.sizing import Measured, save_measured

TOP_DOCUMENTS = 20
BLOCK_DOCUMENTS = 16
SEGMENT_POSTINGS = 150_000
QUERY_BATCH_BYTES = 4 << 20
CANDIDATE_SCHEMA = "query bigint, doc_id bigint, score bigint"

_RANKED_SCHEMA = f"{CANDIDATE_SCHEMA}, rank int"
# Fixed memory overhead per query, incurred even if its text is empty.
_BYTES_PER_QUERY = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 12
    b_hundredths: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise SpecError(
                "k1 must not be negative, and b must lie between 0 and 100 hundredths"
            )

    @staticmethod
    def weight(holders: int, documents: int) -> int:
        """Return the IDF weight of a term with document frequency ``holders``."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_lengths: np.ndarray,
        documents: int,
        total_length: int,
    ) -> np.ndarray:
        """Return the length-normalized term frequency component of the BM25 score."""
        norms = (
            100
            - self.b_hundredths
            + self.b_hundredths * doc_lengths * documents // total_length
        )
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


@dataclass(frozen=True)
class _Ranking:
    top: int
    scoring: Bm25
    block_documents: int
    segment_postings: int


def _batch_queries(queries: Measured, batch_bytes: int) -> Iterator[dict[int, Counter]]:
    """Yield size-bounded batches of term counts keyed by query id. Always yields at least one."""
    batch, used_bytes = {}, 0
    repartitioned = queries.frame.select("query", "text").repartition(
        1 + queries.size // batch_bytes
    )
    for query_id, text in repartitioned.toLocalIterator():
        if batch and used_bytes + len(text) > batch_bytes:
            yield batch
            batch, used_bytes = {}, 0
        batch[query_id] = Counter(folded_words(bytes(text)))
        used_bytes += len(text) + _BYTES_PER_QUERY
    yield batch


def _build_term_vectors(texts: DataFrame, vocabulary: list[bytes]) -> Measured:
    """Compute ``length`` and ``vocabulary`` term frequencies for documents with at least one term."""
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.binary())
    )
    vocab_size = max(len(vocabulary), 1)

    def count_terms(text_batch: pa.Array) -> tuple:
        words, doc_indices = batch_normalized_words(text_batch)
        term_ids = pc.index_in(words, vocab_broadcast.value).fill_null(-1).to_numpy()
        doc_term_keys, term_freqs = np.unique(
            (doc_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
        )
        terms_per_doc = np.bincount(
            doc_term_keys // vocab_size, minlength=len(text_batch)
        )
        return (
            np.bincount(doc_indices, minlength=len(text_batch)),
            to_list_array((doc_term_keys % vocab_size).astype(np.int32), terms_per_doc),
            to_list_array(term_freqs.astype(np.int32), terms_per_doc),
        )

    schema = "length bigint, terms array<int>, counts array<int>"
    vectors = append_arrow_columns(texts, [col("text")], count_terms, schema).drop(
        "text"
    )
    return save_measured(
        vectors.filter("length > 0"), materialize, total_length="sum(length)"
    )


def build_weighted_query(
    counts: Counter, term_lookup: dict[bytes, tuple[int, int]]
) -> Query:
    """Build a query from the terms in ``term_lookup``, which maps scoring terms to (index, weight)."""
    pairs = sorted(
        (term_lookup[term][0], term_lookup[term][1] * n)
        for term, n in counts.items()
        if term in term_lookup
    )
    return Query(*np.array(pairs, np.int64).reshape(-1, 2).T)


def to_candidate_batches(top_k_by_query: dict[int, TopK]) -> Iterator[pa.RecordBatch]:
    """Convert one task's top-k results, keyed by query id, to ``CANDIDATE_SCHEMA`` batches."""
    if non_empty := {
        query_id: top_k for query_id, top_k in top_k_by_query.items() if len(top_k.ids)
    }:
        columns = {
            "query": np.repeat(
                list(non_empty), [len(top_k.ids) for top_k in non_empty.values()]
            ),
            "doc_id": np.concatenate([top_k.ids for top_k in non_empty.values()]),
            "score": np.concatenate([top_k.scores for top_k in non_empty.values()]),
        }
        yield pa.record_batch(columns)


def _best_of_tasks(
    texts: DataFrame, batch: dict[int, Counter], ranking: _Ranking
) -> DataFrame:
    """Return each task's top-k documents for every query in the batch."""
    vocabulary = sorted(set().union(*batch.values()))
    vectors = _build_term_vectors(texts, vocabulary)
    num_docs = vectors.rows
    total_length = vectors.metrics["total_length"]
    doc_freqs = (
        vectors.frame.select(explode("terms").alias("term")).groupBy("term").count()
    )
    sorted_doc_freqs = doc_freqs.toArrow().sort_by(
        [("count", "descending"), ("term", "ascending")]
    )
    rank_by_term_id = np.zeros(len(vocabulary), np.int32)
    term_lookup = {}
    for term_rank, (term_id, doc_freq) in enumerate(
        zip(*sorted_doc_freqs.to_pydict().values())
    ):
        rank_by_term_id[term_id] = term_rank
        if weight := ranking.scoring.weight(doc_freq, num_docs):
            term_lookup[vocabulary[term_id]] = term_rank, weight
    weighted_queries = {
        query_id: build_weighted_query(counts, term_lookup)
        for query_id, counts in batch.items()
    }
    query_broadcast = texts.sparkSession.sparkContext.broadcast(
        (rank_by_term_id, weighted_queries)
    )

    def build_index(segment: pa.RecordBatch, term_ranks: np.ndarray) -> BlockedIndex:
        terms_per_doc = pc.list_value_length(segment["terms"]).to_numpy()
        term_freqs = segment["counts"].flatten().to_numpy().astype(np.int64)
        doc_lengths = np.repeat(segment["length"].to_numpy(), terms_per_doc)
        segment_vectors = SparseVectors(
            ids=segment["doc_id"].to_numpy(),
            starts=np.cumsum([0, *terms_per_doc]),
            terms=term_ranks[segment["terms"].flatten().to_numpy()],
            values=ranking.scoring.impacts(
                term_freqs, doc_lengths, num_docs, total_length
            ),
        )
        return BlockedIndex(segment_vectors, ranking.block_documents)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_ranks, queries = query_broadcast.value
        top_k_by_query = {query_id: TopK(ranking.top) for query_id in queries}
        for record_batch in batches:
            for segment in slice_batch(record_batch, ranking.segment_postings):
                index = build_index(segment, term_ranks)
                for query_id, query in queries.items():
                    index.search(query, top_k_by_query[query_id])
        yield from to_candidate_batches(top_k_by_query)

    searchable = vectors.frame.filter("doc_id IS NOT NULL AND size(terms) > 0")
    return searchable.select("terms", "counts", "length", "doc_id").mapInArrow(
        search_partition, CANDIDATE_SCHEMA
    )


def rank_in_batches(
    queries: DataFrame,
    find_candidates: Callable[[dict[int, Counter]], DataFrame],
    top: int,
    batch_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Deduplicate and batch the queries, then rank the ``CANDIDATE_SCHEMA`` rows found per batch."""
    spark = queries.sparkSession
    distinct_queries = queries.select(
        col(quoted(id_column)).alias("item_id"),
        bytes_or_empty(text_column).alias("text"),
    ).distinct()
    numbered_queries = distinct_queries.withColumn(
        "query", monotonically_increasing_id()
    )
    materialized_queries = save_measured(numbered_queries, materialize)

    batch_results = []
    for batch in _batch_queries(materialized_queries, batch_bytes):
        path = new_scratch_path(spark, "ranked")
        with short_lived_scratch(spark):
            candidates = find_candidates(batch)
            ranked = top_per_group(
                candidates, ["query"], [desc("score"), "doc_id"], top, "rank"
            )
            ranked.write.parquet(path)
        batch_results.append(spark.read.schema(_RANKED_SCHEMA).parquet(path))
    item_id_lookup = materialized_queries.reduced(lambda df: df.drop("text"))
    joined = skew_join(
        reduce(lambda acc, df: acc.union(df), batch_results), item_id_lookup, "query"
    )
    return joined.select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    *,
    top: int = TOP_DOCUMENTS,
    scoring: Bm25 = Bm25(),
    block_documents: int = BLOCK_DOCUMENTS,
    segment_postings: int = SEGMENT_POSTINGS,
    batch_bytes: int = QUERY_BATCH_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """Return each query's ``top`` documents with a positive score as ``item_id, rank, doc_id, score``.

    Terms are the case-folded words of the full text. Ranks start at 1, and ties are broken by
    ascending document id. A null or empty text has no terms: such documents are ignored and such
    queries return no rows. Duplicate documents are counted and ranked separately. Documents with a
    null id contribute to the statistics but are never returned. Duplicate queries are deduplicated,
    while distinct queries with the same id or a null id are ranked separately. Other columns are
    not read.

    Queries are broadcast in batches of ``batch_bytes`` of text, with one corpus scan per batch.
    ``batch_bytes``, ``block_documents`` and ``segment_postings`` do not affect the result.
    """
    if min(top, block_documents, segment_postings, batch_bytes) < 1:
        raise SpecError(
            "a ranking, a block, a segment and a batch each need a size of at least 1"
        )
    ranking = _Ranking(top, scoring, block_documents, segment_postings)
    texts = docs.select(
        id_as_long(id_column).alias("doc_id"), bytes_or_empty(text_column).alias("text")
    )
    find_candidates = partial(_best_of_tasks, texts, ranking=ranking)
    return rank_in_batches(
        queries, find_candidates, top, batch_bytes, query_id_column, query_text_column
    )
