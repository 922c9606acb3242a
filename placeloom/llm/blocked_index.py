"""An inverted index over sparse vectors, with each posting list partitioned into geometric blocks.

A posting list's documents are clustered by similarity. Each cluster, or *block*, has a *summary*:
the element-wise maximum of its vectors. A query's dot product with a summary is an upper bound on
the score of any member, so blocks that cannot reach the current top-k are pruned without loss.

Term ids are assigned by descending frequency. A document only needs to be found in the posting list
of the rarest term it shares with a query, where it has none of the query's rarer terms. Summaries
are therefore truncated at their list's term, which makes the bounds tight for the long lists.
"""

import io
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SUMMARY_BYTES = 64 << 20

_SKETCH_AXES = 128
_QUANTIZATION_LEVELS = np.iinfo(np.uint8).max
_INITIAL_BATCH_SIZE = 16
_BATCH_GROWTH_FACTOR = 4
_BOUND_CELLS = 1 << 20


class SparseVectors(NamedTuple):
    """CSR vectors: the ``terms`` and positive ``values`` of row ``i`` begin at ``starts[i]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class Query(NamedTuple):
    """Distinct terms in ascending order, each with a positive weight."""

    terms: np.ndarray
    weights: np.ndarray


class TopK:
    """The top ``size`` documents so far, ordered by score descending and then id ascending."""

    def __init__(self, size: int):
        self._size = size
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top-k; ties go to the smaller id."""
        return self.scores[-1] if len(self.scores) == self._size else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate documents into the top-k."""
        eligible = scores >= self.threshold
        ids = np.append(self.ids, ids[eligible])
        scores = np.append(self.scores, scores[eligible])
        top_indices = np.lexsort((ids, -scores))[: self._size]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


def _expand_spans(
    offsets: np.ndarray, span_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the given spans, and each span's start in that result."""
    lengths = offsets[span_ids + 1] - offsets[span_ids]
    starts = np.cumsum(lengths) - lengths
    return (
        np.repeat(offsets[span_ids] - starts, lengths) + np.arange(lengths.sum()),
        starts,
    )


def _cluster(
    rows: np.ndarray, sketches: np.ndarray, block_size: int
) -> list[np.ndarray]:
    """Cluster rows around evenly spaced seeds by cosine similarity; split oversized clusters."""
    if len(rows) <= block_size:
        return [rows]
    row_sketches = sketches[rows]
    nearest = (row_sketches @ row_sketches[::block_size].T).argmax(axis=1)
    sorted_rows = rows[np.argsort(nearest, kind="stable")]
    offsets = [0, *np.cumsum(np.bincount(nearest)).tolist()]
    return [
        sorted_rows[block_start : min(block_start + 2 * block_size, end)]
        for start, end in pairwise(offsets)
        for block_start in range(start, end, 2 * block_size)
    ]


class BlockedIndex:
    """Posting-list blocks and their summaries for a set of non-empty vectors.

    Summaries are quantised to one byte per dimension, rounding up. If their total size exceeds
    ``summary_bytes``, adjacent terms share a dimension. Both loosen the bounds but keep them valid.
    """

    def __init__(
        self,
        vectors: SparseVectors,
        block_size: int,
        summary_bytes: int = SUMMARY_BYTES,
    ):
        self._vectors = vectors
        self._terms, self._lists = np.unique(vectors.terms, return_inverse=True)
        row_indices = np.repeat(np.arange(len(vectors.ids)), np.diff(vectors.starts))
        postings = row_indices[np.argsort(self._lists, kind="stable")]
        sketches = self._directions(row_indices)
        blocks_by_list = [
            _cluster(rows, sketches, block_size)
            for rows in np.split(postings, np.cumsum(np.bincount(self._lists))[:-1])
        ]
        blocks = [block for clusters in blocks_by_list for block in clusters]
        self._list_starts = np.cumsum([0, *map(len, blocks_by_list)])
        self._block_starts = np.cumsum([0, *map(len, blocks)])
        self._members = np.concatenate(blocks)

        max_width = summary_bytes // max(len(blocks), len(vectors.ids))
        width = max(min(len(self._terms), max_width), 1)
        self._axes = np.arange(len(self._terms)) * width // len(self._terms)
        self._step = -(-int(vectors.values.max()) // _QUANTIZATION_LEVELS)
        dense = np.zeros((len(vectors.ids), width), np.uint8)
        quantized = (-(-vectors.values // self._step)).astype(np.uint8)
        np.maximum.at(
            dense.reshape(-1), row_indices * width + self._axes[self._lists], quantized
        )
        self._summaries = np.zeros((len(blocks), width), np.uint8)
        ends = np.repeat(self._axes + 1, np.diff(self._list_starts)).tolist()
        for summary, block, end in zip(self._summaries, blocks, ends):
            np.maximum.reduce(dense[block, :end], out=summary[:end])

    def to_bytes(self) -> bytes:
        """Serialise the vectors, blocks and summaries as compressed arrays."""
        arrays = vars(self) | self._vectors._asdict()
        buffer = io.BytesIO()
        del arrays["_vectors"], arrays["terms"]
        np.savez_compressed(buffer, **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BlockedIndex":
        """Deserialise an index produced by ``to_bytes``, without reclustering."""
        index = cls.__new__(cls)
        arrays = dict(np.load(io.BytesIO(data)))
        arrays["terms"] = arrays["_terms"][arrays["_lists"]]
        index._vectors = SparseVectors(
            *[arrays.pop(name) for name in SparseVectors._fields]
        )
        vars(index).update(arrays)
        return index

    def _directions(self, row_indices: np.ndarray) -> np.ndarray:
        """Return low-dimensional unit vectors whose dot products approximate cosine similarity."""
        signs = 1 - 2 * (self._lists // _SKETCH_AXES % 2)
        buckets = row_indices * _SKETCH_AXES + self._lists % _SKETCH_AXES
        size = len(self._vectors.ids) * _SKETCH_AXES
        sketch = np.bincount(buckets, signs * self._vectors.values, size).reshape(
            -1, _SKETCH_AXES
        )
        norms = np.linalg.norm(sketch, axis=1, keepdims=True)
        return (sketch / np.maximum(norms, 1)).astype(np.float32)

    def _bounds(
        self, blocks: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        axes, axis_starts = np.unique(self._axes[list_ids], return_index=True)
        axis_weights = np.add.reduceat(weights, axis_starts) * self._step
        batches = np.array_split(blocks, 1 + len(blocks) * len(axes) // _BOUND_CELLS)
        return np.concatenate(
            [self._summaries[np.ix_(batch, axes)] @ axis_weights for batch in batches]
        )

    def search(self, query: Query, top_k: TopK) -> int:
        """Update ``top_k`` with every document that could qualify, and return the number scored.

        Blocks are scored in growing batches, highest bound first, so the threshold rises early.
        """
        list_ids = np.minimum(
            np.searchsorted(self._terms, query.terms), len(self._terms) - 1
        )
        is_present = self._terms[list_ids] == query.terms
        list_ids = list_ids[is_present]
        weights = query.weights[is_present]
        if not len(list_ids):
            return 0
        blocks, _ = _expand_spans(self._list_starts, list_ids)
        bounds = self._bounds(blocks, list_ids, weights)
        dense_query = np.zeros(len(self._terms), np.int64)
        dense_query[list_ids] = weights

        is_scored = np.zeros(len(self._vectors.ids), bool)
        pending = np.argsort(-bounds)
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending := pending[bounds[pending] >= top_k.threshold]):
            in_batch = np.zeros_like(is_scored)
            in_batch[
                self._members[
                    _expand_spans(self._block_starts, blocks[pending[:batch_size]])[0]
                ]
            ] = True
            if len(rows := np.flatnonzero(in_batch & ~is_scored)):
                indices, row_starts = _expand_spans(self._vectors.starts, rows)
                products = (
                    dense_query[self._lists[indices]] * self._vectors.values[indices]
                )
                top_k.offer(
                    self._vectors.ids[rows], np.add.reduceat(products, row_starts)
                )
            is_scored |= in_batch
            pending = pending[batch_size:]
            batch_size = batch_size * _BATCH_GROWTH_FACTOR
        return int(is_scored.sum())
