"""Group postings by fingerprint, even when the fingerprints are heavily skewed.

Postings are shuffled as packed arrays, one row per input slice and fingerprint bucket. A resolver
runs on each slice before the shuffle, like a map-side combiner, and on each bucket after it. It
returns the results it can determine along with the unresolved postings, so a hot fingerprint that
makes up a third of the corpus is sent to its bucket only about once per slice.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placeloom.llm.workers import to_list_array, prepare_workers, slice_batch
from placeloom.session import shuffle_partitions

BUCKET_POSTINGS = 400_000
_SLICE_BYTES = 7 << 20


class Postings(NamedTuple):
    """Fingerprint occurrences, stored as three parallel arrays."""

    fingerprint: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    def take(self, selector: np.ndarray) -> "Postings":
        """Return the postings selected by a boolean mask or an index array."""
        return Postings(*[column[selector] for column in self])

    def grouped(self) -> tuple["Postings", np.ndarray]:
        """Return sorted, deduplicated postings and the start index of each one's fingerprint group."""
        ordered = self.take(np.lexsort(self[::-1]))
        ordered = ordered.take(
            np.logical_or.reduce([_run_start_mask(column) for column in ordered])
        )
        is_first = _run_start_mask(ordered.fingerprint)
        return ordered, np.flatnonzero(is_first)[np.cumsum(is_first) - 1]


PostingsResolver = Callable[[Postings], tuple[pa.RecordBatch, Postings]]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _extract_postings(batch: pa.RecordBatch, fingerprint_fn: Callable) -> Postings:
    texts, doc_ids, *extra_columns = [column.to_pylist() for column in batch.columns]
    fingerprints, positions = zip(*map(fingerprint_fn, texts, *extra_columns))
    return Postings(
        np.concatenate(fingerprints).view(np.int64),
        np.repeat(
            np.array(doc_ids, np.int64),
            [len(doc_positions) for doc_positions in positions],
        ),
        np.concatenate(positions).astype(np.int32),
    )


def _pack_buckets(
    results: pa.RecordBatch, unresolved: Postings, num_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per non-empty bucket, spreading ``results`` evenly across rows."""
    bucket = unresolved.fingerprint % num_buckets
    bucket_ids, sizes = np.unique(bucket, return_counts=True)
    ordered = unresolved.take(np.lexsort((unresolved.doc_id, bucket)))
    result_counts = np.diff(
        np.arange(len(bucket_ids) + 1) * results.num_rows // len(bucket_ids)
    )
    columns = {
        name: to_list_array(values, sizes) for name, values in ordered._asdict().items()
    }
    packed_results = to_list_array(results.to_struct_array(), result_counts)
    return pa.record_batch({"bucket": bucket_ids, **columns, "found": packed_results})


def resolve_postings(
    df: DataFrame,
    fingerprint_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
    resolver: PostingsResolver,
    schema: str,
    expected_postings: float,
) -> DataFrame:
    """Apply ``resolver`` to the postings of ``df`` and return its results as rows of ``schema``.

    ``df`` has a binary text column, a document id and any extra columns. ``fingerprint_fn`` takes
    the text and the extra values, and returns fingerprints and their positions.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    num_buckets = max(
        math.ceil(expected_postings / BUCKET_POSTINGS), 4 * shuffle_partitions(spark)
    )

    def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, _SLICE_BYTES):
                postings = _extract_postings(batch_slice, fingerprint_fn)
                if len(postings.position):
                    yield _pack_buckets(*resolver(postings), num_buckets)

    def resolve_bucket(packed: pa.Table) -> pa.Table:
        names = [*Postings._fields, "found"]
        *columns, map_results = [
            packed[name].combine_chunks().flatten() for name in names
        ]
        reduce_results, _ = resolver(
            Postings(*[column.to_numpy() for column in columns])
        )
        return pa.Table.from_batches(
            [pa.RecordBatch.from_struct_array(map_results), reduce_results]
        )

    postings_schema = (
        "fingerprint array<bigint>, doc_id array<bigint>, position array<int>"
    )
    packed_df = df.mapInArrow(
        pack_slices, f"bucket bigint, {postings_schema}, found array<struct<{schema}>>"
    )
    return packed_df.groupBy("bucket").applyInArrow(resolve_bucket, schema)
