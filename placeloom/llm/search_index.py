"""A persistent index of blocked posting lists over all corpus terms, reusable across searches.

The index is a table of *segments*. Each covers a bounded slice of the corpus and stores its own
vocabulary, vectors, blocks and summaries, so a build shuffles no postings and a word that occurs in
every document is not a hot key. Only document frequencies are aggregated across the corpus. A
search needs no document text or clustering, and returns the same rows as ``search.rank_documents``.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, col, inline

from placeloom.errors import SpecError, StorageError
from placeloom.llm import search
from placeloom.llm.blocked_index import BlockedIndex, TopK, Query, SparseVectors
from placeloom.llm.frames import bytes_or_empty, id_as_long
from placeloom.llm.search import Bm25
from placeloom.llm.words import batch_normalized_words
from placeloom.llm.workers import (
    SLICE_SIZE,
    append_arrow_columns,
    to_list_array,
    prepare_workers,
    slice_batch,
)
from placeloom.storage.commits import CommitLog
from placeloom.storage.files import join_path, read_text, write_text

_SEGMENT_SCHEMA = "vocabulary array<binary>, holders array<bigint>, blocks binary"
_TERM_SCHEMA = "term binary, holders bigint"
# Each segment is one large row. Small row groups limit how many a reader holds in memory at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing: text bytes and summary bytes per segment, and documents per block."""

    text_bytes: int = SLICE_SIZE
    summary_bytes: int = 4 << 20
    block_documents: int = search.BLOCK_DOCUMENTS

    def __post_init__(self):
        if min(self.text_bytes, self.summary_bytes, self.block_documents) < 1:
            raise SpecError(
                "a segment, its summaries and a block each need a size of at least 1"
            )


def _document_lengths(texts: pa.Array) -> list[np.ndarray]:
    return [np.bincount(batch_normalized_words(texts)[1], minlength=len(texts))]


def _build_segment(
    docs: pa.RecordBatch, compute_impacts: Callable, layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Yield a segment with terms in descending document frequency, or nothing if there are no terms."""
    words, doc_indices = batch_normalized_words(docs["text"])
    if not len(words):
        return
    encoded = words.dictionary_encode()
    doc_lengths = np.bincount(doc_indices)
    vocab_size = len(encoded.dictionary)
    doc_term_keys, term_freqs = np.unique(
        doc_indices * vocab_size + encoded.indices.to_numpy(), return_counts=True
    )
    doc_indices, term_ids = np.divmod(doc_term_keys, vocab_size)
    doc_freqs = np.bincount(term_ids)
    term_order = np.argsort(-doc_freqs, kind="stable")

    blocks = None
    if (
        has_id := docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)[doc_indices]
    ).any():
        searchable_indices, starts = np.unique(doc_indices[has_id], return_index=True)
        vectors = SparseVectors(
            ids=docs["doc_id"].take(searchable_indices).to_numpy(),
            starts=np.append(starts, has_id.sum()),
            terms=np.argsort(term_order).astype(np.int32)[term_ids[has_id]],
            values=compute_impacts(term_freqs, doc_lengths[doc_indices])[has_id].astype(
                np.int32
            ),
        )
        blocks = BlockedIndex(
            vectors, layout.block_documents, layout.summary_bytes
        ).to_bytes()
    columns = {
        "vocabulary": to_list_array(encoded.dictionary.take(term_order), [vocab_size]),
        "holders": to_list_array(doc_freqs[term_order], [vocab_size]),
        "blocks": pa.array([blocks], pa.binary()),
    }
    yield pa.record_batch(columns)


def _remap_query_terms(query: Query, segment_term_ids: np.ndarray) -> Query:
    """Map a query to segment-local term ids, dropping terms absent from the segment (negative ids)."""
    local_ids = segment_term_ids[query.terms]
    order = np.argsort(local_ids)[np.count_nonzero(local_ids < 0) :]
    return Query(local_ids[order], query.weights[order])


class SearchIndex:
    """A search index stored in a directory. Each build commits atomically and supersedes the last."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._builds = CommitLog(spark, folder)
        prepare_workers(spark)

    def build(
        self,
        docs: DataFrame,
        *,
        scoring: Bm25 = Bm25(),
        layout: IndexLayout = IndexLayout(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Index full texts in two passes, the first of which computes the mean document length.

        Null or empty texts have no terms and are ignored. Duplicate documents are counted
        separately. Documents with a null id contribute to the statistics but are never returned.
        A text larger than a segment is not split. Other columns are not read, and ``layout`` does
        not affect search results.
        """
        texts = docs.select(
            bytes_or_empty(text_column).alias("text"),
            id_as_long(id_column).alias("doc_id"),
        )
        lengths_df = append_arrow_columns(
            texts, [col("text")], _document_lengths, "length bigint"
        )
        num_docs, total_length = lengths_df.selectExpr(
            "count_if(length > 0)", "sum(length)"
        ).first()
        compute_impacts = partial(
            scoring.impacts, documents=num_docs, total_length=total_length
        )

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment_docs in slice_batch(batch, layout.text_bytes):
                    yield from _build_segment(segment_docs, compute_impacts, layout)

        def write_index(path: str) -> None:
            segments = texts.mapInArrow(build_segments, _SEGMENT_SCHEMA)
            segments.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
                join_path(path, "segments")
            )
            segment_doc_freqs = self._segments(path).select(
                inline(arrays_zip("vocabulary", "holders"))
            )
            terms = (
                segment_doc_freqs.groupBy("vocabulary")
                .agg(F.sum("holders"))
                .toDF("term", "holders")
            )
            terms.write.parquet(join_path(path, "terms"))
            write_text(
                self._spark,
                join_path(path, "_CORPUS"),
                json.dumps({"documents": num_docs}),
            )

        self._builds.commit(uuid.uuid4().hex[:8], write_index)

    def search(
        self,
        queries: DataFrame,
        *,
        top: int = search.TOP_DOCUMENTS,
        batch_bytes: int = search.QUERY_BATCH_BYTES,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each query's ``top`` documents with a positive score as ``item_id, rank, doc_id, score``.

        Ties are broken by ascending document id, queries without terms return no rows, and duplicate
        queries are deduplicated. The index is scanned once per ``batch_bytes`` of query text.
        """
        if min(top, batch_bytes) < 1:
            raise SpecError("a ranking and a batch each need a size of at least 1")
        if not (builds := self._builds.commits()):
            raise StorageError(f"no corpus has been indexed in {self._folder}")
        find_candidates = partial(self._best_of_tasks, builds[-1].path, top)
        return search.rank_in_batches(
            queries, find_candidates, top, batch_bytes, id_column, text_column
        )

    def _segments(self, path: str) -> DataFrame:
        return self._spark.read.schema(_SEGMENT_SCHEMA).parquet(
            join_path(path, "segments")
        )

    def _weights(self, path: str, wanted: set[bytes]) -> dict[bytes, int]:
        """Return the nonzero IDF weights of the indexed terms in one size-bounded query batch."""
        num_docs = json.loads(read_text(self._spark, join_path(path, "_CORPUS")))[
            "documents"
        ]
        query_terms = self._spark.createDataFrame(
            pa.table({"term": pa.array(wanted, pa.binary())})
        )
        terms = self._spark.read.schema(_TERM_SCHEMA).parquet(join_path(path, "terms"))
        doc_freqs = (
            terms.join(broadcast(query_terms), "term", "left_semi")
            .toArrow()
            .to_pydict()
        )
        weights = {
            term: Bm25.weight(doc_freq, num_docs)
            for term, doc_freq in zip(*doc_freqs.values())
        }
        return {term: weight for term, weight in weights.items() if weight}

    def _best_of_tasks(
        self, path: str, top: int, batch: dict[int, Counter]
    ) -> DataFrame:
        weights = self._weights(path, set().union(*batch.values()))
        term_lookup = {
            term: (term_id, weights[term]) for term_id, term in enumerate(weights)
        }
        weighted_queries = {
            query_id: search.build_weighted_query(counts, term_lookup)
            for query_id, counts in batch.items()
        }
        query_broadcast = self._spark.sparkContext.broadcast(
            (pa.array(list(term_lookup), pa.binary()), weighted_queries)
        )

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms, queries = query_broadcast.value
            top_k_by_query = {query_id: TopK(top) for query_id in queries}
            for vocabulary, blocks in (
                row for record_batch in batches for row in zip(*record_batch.columns)
            ):
                segment_term_ids = (
                    pc.index_in(terms, vocabulary.values).fill_null(-1).to_numpy()
                )
                if (segment_term_ids >= 0).any():
                    index = BlockedIndex.from_bytes(blocks.as_py())
                    for query_id, query in queries.items():
                        index.search(
                            _remap_query_terms(query, segment_term_ids),
                            top_k_by_query[query_id],
                        )
            yield from search.to_candidate_batches(top_k_by_query)

        segments = self._segments(path).select("vocabulary", "blocks").dropna()
        return segments.mapInArrow(search_segments, search.CANDIDATE_SCHEMA)
