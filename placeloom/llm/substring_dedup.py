"""Remove passages that occur in earlier documents, using relative Lempel-Ziv (RLZ) parsing.

Documents are split into blocks, and each block is greedily factorized against indexed reference
blocks from documents with smaller IDs. Long factors, and windows that cross factor boundaries, form
the duplicate spans; no other words are removed. Factorizing against every block would be quadratic,
so two passes select the references that can contribute a span:

1. Each window selects an *anchor* (minimizer): its shorter n-gram with the smallest fingerprint.
   Equal windows select equal anchors. For each of its anchors, a block is factorized against one
   earlier block with that anchor. This finds most duplicates.
2. The remaining literals (unmatched text) may still occur in another block, where the earliest copy
   is also a literal. These are indexed by their full windows and factorized against each other.

The result is the same as factorizing against all references. A block never has more references than
windows, even if its passage occurs in a million different contexts.
"""

import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    length,
    struct,
    zeroifnull,
)

from placeloom.errors import SpecError
from placeloom.llm.frames import (
    bytes_or_empty,
    id_as_long,
    materialize_and_release,
    row_key,
    unique_column_name,
)
from placeloom.llm.postings import Postings, resolve_postings
from placeloom.llm.rlz import ReferenceBlock
from placeloom.llm.words import WHITESPACE_WORD_PATTERN, merge_spans
from placeloom.llm.workers import append_arrow_columns
from placeloom.operators.joins import skew_join
from placeloom.storage.sizing import save_measured

WINDOW_WORDS = 13
BLOCK_WINDOWS = 128

# Maximum difference between the window length and the anchor length, in words.
_ANCHOR_SLACK = 5
_BYTES_PER_WORD = 5
_WORD = re.compile(WHITESPACE_WORD_PATTERN.encode())
_SPANS_TYPE = "array<struct<first_word: int, end_word: int>>"
# ``place`` identifies a block within its document.
_BLOCKS_SCHEMA = "blocks array<struct<place: int, first_word: int, words: binary>>"
_OWN = ["doc_id", "place"]
_REFERENCE = ["reference_id", "reference_place"]
_LINK_COLUMNS = _OWN + _REFERENCE
_LINKS_SCHEMA = """
    doc_id bigint, place int, reference_id bigint, reference_place int, first int, last int"""


@cache
def _weights(width: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", position) | 1 for position in range(width)],
        np.uint64,
    )


def _hash_windows(words: list[bytes], width: int) -> np.ndarray:
    """Hash each window of ``width`` words to 64 bits, as a weighted sum of its word hashes."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.correlate(hashes, _weights(width))


def _anchor_slack(window: int) -> int:
    return min(_ANCHOR_SLACK, window // 2)


def _select_anchors(
    text: bytes, window: int, block_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's anchor hashes and the position of the first window selecting each."""
    ngram_hashes = _hash_windows(text.split(), window - _anchor_slack(window))
    if len(ngram_hashes) <= _anchor_slack(window):
        return ngram_hashes[:0], np.arange(0)
    starts = np.arange(len(ngram_hashes) - _anchor_slack(window))
    anchor_positions = starts + sliding_window_view(
        ngram_hashes, _anchor_slack(window) + 1
    ).argmin(axis=1)
    is_new = (np.diff(anchor_positions, prepend=-1) != 0) | (
        starts % block_windows == 0
    )
    return ngram_hashes[anchor_positions[is_new]], starts[is_new]


def _link_to_earliest_block(
    postings: Postings, per_place: int
) -> tuple[pa.RecordBatch, Postings]:
    """Link blocks that share a fingerprint across documents to the earliest block containing it.

    The earliest block links to itself. Each link records its ``first`` and ``last`` matching
    position. The earliest document's postings are returned as unresolved, along with one later
    posting so that other rows with the same ID can detect that the fingerprint is shared.
    """
    sorted_postings, group_starts = postings.grouped()
    is_later = sorted_postings.doc_id > sorted_postings.doc_id[group_starts]
    is_shared = np.bincount(group_starts, is_later)[group_starts] > 0
    shared = sorted_postings.take(is_shared)
    earliest = sorted_postings.take(group_starts[is_shared])
    link_keys = [
        shared.doc_id,
        shared.position // per_place,
        earliest.doc_id,
        earliest.position // per_place,
    ]
    by_link = pa.table([*link_keys, shared.position], [*_LINK_COLUMNS, "at"]).group_by(
        _LINK_COLUMNS, use_threads=False
    )
    links = by_link.aggregate([("at", "min"), ("at", "max")])
    columns = [
        links[name].combine_chunks() for name in (*_LINK_COLUMNS, "at_min", "at_max")
    ]
    unresolved = sorted_postings.take(~(is_later & np.roll(is_later, 1)))
    return pa.record_batch(columns, [*_LINK_COLUMNS, "first", "last"]), unresolved


def _find_anchor_links(texts: DataFrame, window: int, block_windows: int) -> DataFrame:
    total_bytes = texts.agg(zeroifnull(F.sum(length("text")))).first()[0]
    links = resolve_postings(
        texts.select("text", "doc_id"),
        partial(_select_anchors, window=window, block_windows=block_windows),
        partial(_link_to_earliest_block, per_place=block_windows),
        _LINKS_SCHEMA,
        expected_postings=total_bytes
        / _BYTES_PER_WORD
        * 2
        / (_anchor_slack(window) + 2),
    )
    return materialize_and_release(links)


def _find_window_links(literals: DataFrame, window: int) -> DataFrame:
    def fingerprint_windows(
        words: bytes, block_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = _hash_windows(words.split(), window)
        return fingerprints, np.full(len(fingerprints), block_id)

    total_bytes = literals.agg(zeroifnull(F.sum(length("words")))).first()[0]
    input_df = literals.select("words", "doc_id", "place")
    resolve_fn = partial(_link_to_earliest_block, per_place=1)
    links = resolve_postings(
        input_df,
        fingerprint_windows,
        resolve_fn,
        _LINKS_SCHEMA,
        total_bytes / _BYTES_PER_WORD,
    )
    return materialize_and_release(links)


def _materialize_blocks(
    df: DataFrame, input_columns: list[str], split_fn: Callable[..., Iterator]
) -> DataFrame:
    """Apply ``split_fn`` to each row's ``input_columns`` and materialize the resulting blocks."""

    def split_batch(*columns: pa.Array) -> list[list]:
        return [
            [
                list(split_fn(*row))
                for row in zip(*[column.to_pylist() for column in columns])
            ]
        ]

    blocks = append_arrow_columns(
        df, list(map(col, input_columns)), split_batch, _BLOCKS_SCHEMA
    )
    return materialize_and_release(blocks.select("doc_id", "row_key", inline("blocks")))


def _extract_linked_blocks(
    texts: DataFrame, links: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Extract from each linked block the range of words whose windows select a shared anchor."""

    def slice_blocks(
        text: bytes, block_ranges: list[dict]
    ) -> Iterator[tuple[int, int, bytes]]:
        words = text.split()
        for block_id, first, last in (block.values() for block in block_ranges):
            end = (
                min(last + _anchor_slack(window), (block_id + 1) * block_windows - 1)
                + window
            )
            yield block_id, first, b" ".join(words[first:end])

    block_range = struct("place", F.min("first"), F.max("last")).alias("block")
    by_block = links.groupBy(*_OWN).agg(block_range)
    by_doc = by_block.groupBy("doc_id").agg(collect_list("block").alias("wanted"))
    linked_texts = skew_join(
        texts, save_measured(by_doc, materialize_and_release), "doc_id"
    )
    return _materialize_blocks(linked_texts, ["text", "wanted"], slice_blocks)


def _factorize_blocks(
    blocks: DataFrame, links: DataFrame, reference_agg: Column, window: int
) -> DataFrame:
    """Factorize each block against its references; ``starts`` holds spans of matched window starts.

    Rows that share an ID can have different blocks with the same ``place``. ``reference_agg``
    aggregates them into the array of blocks to use as references.
    """

    def factorize_batch(references: pa.Array, targets: pa.Array) -> list[list]:
        index_reference = lru_cache(maxsize=16)(
            lambda reference: ReferenceBlock(reference.split())
        )
        batch_pairs = zip(references.to_pylist(), targets.to_pylist())
        return [
            [
                index_reference(reference).copied_windows(target.split(), window)
                for reference, target in batch_pairs
            ]
        ]

    references = blocks.groupBy(*_OWN).agg(reference_agg).toDF(*_REFERENCE, "offered")
    cross_doc_links = (
        links.filter("doc_id > reference_id").select(*_LINK_COLUMNS).distinct()
    )
    # Each slice of the corpus links to its own earliest copy, so no reference becomes a hot key.
    linked_references = cross_doc_links.join(references, _REFERENCE).selectExpr(
        *_OWN, "explode(offered) AS reference"
    )
    pairs = skew_join(blocks, linked_references, _OWN)
    parsed = append_arrow_columns(
        pairs,
        [col("reference"), col("words")],
        factorize_batch,
        f"starts {_SPANS_TYPE}",
    )
    exploded = parsed.selectExpr(
        "row_key", "place", "first_word AS at", "inline(starts)"
    )
    span = expr(
        "named_struct('first_word', at + first_word, 'end_word', at + end_word)"
    )
    by_block = exploded.groupBy("row_key", "place").agg(
        collect_set(span).alias("starts")
    )
    return materialize_and_release(by_block)


def _extract_literals(blocks: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """Extract runs of unmatched windows, using a hash of each run's words as its ``place``."""

    def slice_literals(
        block: bytes, offset: int, starts: list[dict] | None
    ) -> Iterator[tuple[int, int, bytes]]:
        words = block.split()
        covered = merge_spans(tuple(span.values()) for span in starts or [])
        boundaries = [
            0,
            *(boundary - offset for span in covered for boundary in span),
            len(words) - window + 1,
        ]
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if start < end:
                literal = b" ".join(words[start : end + window - 1])
                yield xxhash.xxh32_intdigest(literal) >> 1, offset + start, literal

    parsed = skew_join(blocks, found, ["row_key", "place"], "left")
    return _materialize_blocks(
        parsed, ["words", "first_word", "starts"], slice_literals
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Return ``(row_key, spans)``, the unmerged duplicate spans of each document that has any."""
    links = _find_anchor_links(texts, window, block_windows)
    blocks = _extract_linked_blocks(texts, links, window, block_windows)
    anchor_matches = _factorize_blocks(blocks, links, array(F.min("words")), window)
    literals = _extract_literals(blocks, anchor_matches, window)
    literal_matches = _factorize_blocks(
        literals, _find_window_links(literals, window), collect_set("words"), window
    )
    starts = anchor_matches.union(literal_matches).select("row_key", inline("starts"))
    span = expr(
        f"named_struct('first_word', first_word, 'end_word', end_word + {window - 1})"
    )
    return starts.groupBy("row_key").agg(collect_set(span).alias("spans"))


def _remove_spans(text: bytes, found: list[dict] | None) -> tuple:
    if not found:
        return len(text.split()), 0, [], text.decode(errors="replace")
    spans = merge_spans((span["first_word"], span["end_word"]) for span in found)
    word_offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    boundaries = [
        0,
        *(word_offsets[index] for span in spans for index in span),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    n_removed = sum(end - start for start, end in spans)
    return len(word_offsets) - 1, n_removed, spans, kept_text.decode(errors="replace")


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Append ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    A whitespace-delimited word is removed if it is part of ``window_words`` consecutive words that
    also occur in a document with a smaller ID. Windows are matched against the original input, not
    the deduplicated text. Spans are zero-based word offsets with exclusive ends. Removing a word
    also removes its trailing whitespace; all other formatting is preserved.

    Nothing is removed from null or empty texts, or those shorter than a window. Rows with the same
    ID are not matched against each other, so duplicate rows get the same result. Rows with a null
    ID are kept intact and never used as references. ``block_windows`` limits the block size without
    affecting the result.
    """
    if window_words < 1 or block_windows < 1:
        raise SpecError(
            "a window needs at least one word, and a block at least one window"
        )
    key = row_key(id_column, text_column)
    texts = docs.select(
        id_as_long(id_column).alias("doc_id"),
        key.alias("row_key"),
        bytes_or_empty(text_column).alias("text"),
    )
    duplicate_spans = _find_duplicate_spans(
        texts.filter("doc_id IS NOT NULL"), window_words, block_windows
    )

    key_column = unique_column_name(docs, "_row_key")
    spans_column = unique_column_name(docs, "_spans")
    spans = save_measured(
        duplicate_spans.toDF(key_column, spans_column), materialize_and_release
    )
    return append_arrow_columns(
        skew_join(docs.withColumn(key_column, key), spans, key_column, "left"),
        [bytes_or_empty(text_column), col(spans_column)],
        lambda text_batch, found: list(
            zip(*map(_remove_spans, text_batch.to_pylist(), found.to_pylist()))
        ),
        f"n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}, kept_text string",
    ).drop(key_column, spans_column)
