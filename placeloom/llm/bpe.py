"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap queue.

Text is split into pre-tokens by a regex. The bytes of a pre-token form a linked list, and each
adjacent pair that forms a vocabulary token is queued in the bucket for its rank. Find-first-set
over a two-level bitmap locates the lowest non-empty bucket, so no merge rescans the pre-token, and
a million-byte pre-token costs about as much per byte as a short word.
"""

from array import array
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placeloom.functions.columns import quoted
from placeloom.llm.frames import bytes_or_empty
from placeloom.llm.pre_tokens import PreTokenizer
from placeloom.llm.workers import append_arrow_columns, to_list_array

# The pre-tokenisation regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_MAX_ENTRIES = 650_000
_CACHE_MAX_KEY_LENGTH = 32


class RankQueue:
    """A priority queue of linked-list positions, ordered by merge rank and then by position.

    Bit ``r % 256`` of leaf ``r // 256`` is set while bucket ``r`` is non-empty, and bit ``l`` of
    the summary is set while leaf ``l`` is non-zero.
    """

    __slots__ = ("_buckets", "_leaves", "_summary")

    def __init__(self, num_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        self._leaves = [0] * ((num_ranks >> 8) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        bucket = self._buckets[rank]
        if not bucket:
            leaf = rank >> 8
            self._leaves[leaf] |= 1 << (rank & 255)
            self._summary |= 1 << leaf
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield ``(rank, position)`` in order, including items pushed during iteration."""
        buckets, leaves = self._buckets, self._leaves
        while summary := self._summary:
            leaf_bit = summary & -summary
            leaf = leaf_bit.bit_length() - 1
            bits = leaves[leaf]
            rank_bit = bits & -bits
            rank = (leaf << 8) + rank_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                leaves[leaf] = bits ^ rank_bit
                if bits == rank_bit:
                    self._summary = summary ^ leaf_bit
            yield rank, position


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is its merge rank."""

    def __init__(self, vocab: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self._pieces = pa.array(vocab, pa.binary())
        self._ranks = {token: rank for rank, token in enumerate(vocab)}
        self._widths = [len(token) for token in vocab]
        self._pre_tokenizer = PreTokenizer(pattern)
        self._queue = RankQueue(len(vocab))
        self._memo: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Return the token ids of one pre-token, skipping merges if it is in the vocabulary."""
        get_rank = self._ranks.get
        token_lengths = self._widths
        push = self._queue.push
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        size = len(word)
        # Symbols are indexed by start offset. An end of 0 marks one merged into its left neighbour.
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))
        for start in range(size - 1):
            if (rank := get_rank(word[start : start + 2])) is not None:
                push(rank, start)
        for rank, start in self._queue.drain():
            middle, end = ends[start], start + token_lengths[rank]
            if not middle or ends[middle] != end:
                continue  # Stale: one of the two symbols has changed since the pair was queued.
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(word[previous[start] : end])) is not None:
                push(rank, previous[start])
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                push(rank, start)
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]

    def _remember(self, pre_token: str) -> bytes:
        packed = array(
            "i", self.merge(pre_token.encode(errors="surrogateescape"))
        ).tobytes()
        if len(pre_token) <= _CACHE_MAX_KEY_LENGTH:
            if len(self._memo) >= _CACHE_MAX_ENTRIES:
                self._memo.clear()
            self._memo[pre_token] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text. Invalid UTF-8 bytes are encoded as is."""
        get_cached = self._memo.get
        encode_and_cache = self._remember
        packed = []
        for words in map(self._pre_tokenizer.split, texts.to_pylist()):
            packed.append(
                b"".join([get_cached(word) or encode_and_cache(word) for word in words])
            )
        ids = np.frombuffer(b"".join(packed), np.intc)
        return to_list_array(
            ids, [len(text_ids) // ids.itemsize for text_ids in packed]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._pieces)))
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return pc.binary_join(
            to_list_array(self._pieces.take(masked_ids), lengths), b""
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Append ``token_ids`` and, if ``round_trip`` is set, their bytes as ``decoded``.

    Special token strings are encoded as ordinary text. Null and empty texts produce an empty list.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        token_ids = tokenizer_bc.value.encode(texts)
        return (
            [token_ids, tokenizer_bc.value.decode(token_ids)]
            if round_trip
            else [token_ids]
        )

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return append_arrow_columns(docs, [bytes_or_empty(text_column)], tokenize, schema)


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids and append the bytes as ``decoded``.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    inputs = [col(quoted(ids_column))]
    return append_arrow_columns(
        df, inputs, lambda ids: [tokenizer_bc.value.decode(ids)], "decoded binary"
    )
