"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

The automaton indexes every window (word n-gram) of the normalised benchmark items, so matching
ignores case, punctuation and layout. Each text is scanned once, in the task that reads it, and
the hits are mapped back to offsets in the original text.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from placeloom.errors import SpecError
from placeloom.functions.columns import quoted, evaluate_once
from placeloom.llm.automaton import UNKNOWN, WordAutomaton
from placeloom.llm.frames import (
    bytes_or_empty,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from placeloom.llm.words import (
    NORMALIZED_WORD_PATTERN,
    folded_words,
    normalized_words_column,
    merge_spans,
)
from placeloom.llm.workers import (
    append_arrow_columns,
    to_list_array,
    python_memory_bytes,
)
from placeloom.operators.joins import skew_join
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match.
WORDS_PER_HIT = 20

# Automaton memory use as a multiple of its windows' size, during and after construction.
_WHILE_BUILT, _WHEN_BUILT = 8, 2
_SPANS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_SCHEMA}"
)
_PRIOR_HITS_SCHEMA = (
    f"array<struct<item_ids: array<string>, hit_spans: {_SPANS_SCHEMA}>>"
)


class _BenchmarkIndex(NamedTuple):
    """The word-to-id mapping, the automaton, its sorted accepting states, and their item ids."""

    numbers: dict[bytes, int]
    automaton: WordAutomaton
    states: np.ndarray
    items: pa.ListArray


def benchmark_windows(
    items: DataFrame, id_column: str, text_columns: Sequence[str], window_words: int
) -> DataFrame:
    """Return the distinct ``(item_id, window)`` pairs.

    A text shorter than ``window_words`` yields one window, or none if it has no words.
    """

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window_words), " ")
        )

    window_arrays = [
        evaluate_once(normalized_words_column(text_or_empty(column)), build_windows)
        for column in text_columns
    ]
    item_id = col(quoted(id_column)).cast("string").alias("item_id")
    windows_df = items.select(item_id, explode(concat(*window_arrays)).alias("window"))
    return windows_df.filter("window <> ''").distinct()


def automaton_budget(spark: SparkSession) -> int:
    """Return the maximum bytes of windows whose automaton fits in half of any Python process's memory."""
    driver_bytes = python_memory_bytes(spark, "driver")
    executor_bytes = python_memory_bytes(spark, "executor")
    return min(driver_bytes // _WHILE_BUILT, executor_bytes // _WHEN_BUILT) // 2


def _build_benchmark_index(windows_df: DataFrame) -> _BenchmarkIndex:
    table = windows_df.select("item_id", col("window").cast("binary")).toArrow()
    patterns = pc.split_pattern(table["window"].combine_chunks(), " ")
    words = patterns.flatten().dictionary_encode()
    word_to_id = {
        word: word_id
        for word_id, word in enumerate(words.dictionary.to_pylist(), start=1)
    }
    automaton = WordAutomaton(
        words.indices.to_numpy() + 1, patterns.value_lengths().to_numpy()
    )
    states, counts = np.unique(automaton.accepting, return_counts=True)
    item_ids = table["item_id"].combine_chunks().take(np.argsort(automaton.accepting))
    return _BenchmarkIndex(
        word_to_id, automaton, states.astype(np.int64), to_list_array(item_ids, counts)
    )


def _find_matches(
    index: _BenchmarkIndex, texts: list[bytes]
) -> Iterator[tuple[int, list, list]]:
    """Yield the word count, matched word spans and matched item ids for each text."""
    encoded_texts = []
    for words in map(folded_words, texts):
        # No window contains the empty word, so this sentinel prevents matches across texts.
        words.append(b"")
        encoded_texts.append(
            np.fromiter(map(index.numbers.get, words, repeat(UNKNOWN)), np.int32)
        )
    offsets = np.cumsum([0, *map(len, encoded_texts)])
    all_matches = index.automaton.find(np.concatenate(encoded_texts))
    matches_by_text = np.split(
        all_matches, np.searchsorted(all_matches[:, 0], offsets[1:-1])
    )
    for word_ids, offset, matches in zip(encoded_texts, offsets, matches_by_text):
        spans, item_ids = [], []
        if len(matches):
            spans = list(map(tuple, (matches[:, :2] - offset).tolist()))
            items = index.items.take(
                np.searchsorted(index.states, np.unique(matches[:, 2]))
            )
            item_ids = items.flatten().drop_null().unique().to_pylist()
        yield len(word_ids) - 1, spans, item_ids


def _add_char_offsets(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Extend each word span with its start and end offsets in the text, in code points."""
    if not spans:
        return []
    word_offsets = [
        word.span()
        for word in re.finditer(NORMALIZED_WORD_PATTERN, text.decode(errors="replace"))
    ]
    return [
        (first, end, word_offsets[first][0], word_offsets[end - 1][1])
        for first, end in spans
    ]


def _build_result_row(
    text: bytes, occurrences: tuple[int, list, list], earlier: list[dict] | None
) -> tuple:
    """Build the result row for a text, merging in the hits from earlier shards."""
    n_words, spans, item_ids = occurrences
    for prior_hits in earlier or []:
        spans += [
            (span["first_word"], span["end_word"]) for span in prior_hits["hit_spans"]
        ]
        item_ids += prior_hits["item_ids"]
    merged = merge_spans(spans)
    return (
        n_words,
        sum(end - start for start, end in merged),
        sorted(set(item_ids)),
        _add_char_offsets(text, merged),
    )


def _scan(
    docs: DataFrame, windows_df: DataFrame, text: Column, earlier: Column
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_benchmark_index(windows_df)
    )

    def scan_texts(text_array: pa.Array, prior_hits: pa.Array) -> list[tuple]:
        texts = text_array.to_pylist()
        return list(
            zip(
                *map(
                    _build_result_row,
                    texts,
                    _find_matches(broadcast_index.value, texts),
                    prior_hits.to_pylist(),
                )
            )
        )

    return append_arrow_columns(
        docs, [text, earlier.cast(_PRIOR_HITS_SCHEMA)], scan_texts, _RESULT_SCHEMA
    )


def _scan_shards(
    docs: DataFrame, shards: Sequence[DataFrame], text: Column
) -> DataFrame:
    """Scan once per shard of windows. All but the last scan materialize their hits, never the texts."""
    *prior_shards, last_shard = shards
    if not prior_shards:
        return _scan(docs, last_shard, text, lit(None))
    join_key = unique_column_name(docs, "_digest")
    prior_hits_column = unique_column_name(docs, "_earlier")
    digest = unhex(sha2(text, 256)).alias(join_key)
    texts_df = docs.select(digest, text.alias("text"))

    def materialize_hits(shard: DataFrame) -> DataFrame:
        matched_df = _scan(texts_df, shard, col("text"), lit(None)).filter("n_hit > 0")
        return materialize(
            matched_df.select(join_key, "item_ids", "hit_spans").distinct()
        )

    by_digest = reduce(
        lambda acc, df: acc.union(df), map(materialize_hits, prior_shards)
    ).groupBy(join_key)
    hits_df = by_digest.agg(
        collect_list(struct("item_ids", "hit_spans")).alias(prior_hits_column)
    )
    joined_df = skew_join(
        docs.select("*", digest), save_measured(hits_df, materialize), join_key, "left"
    )
    return _scan(joined_df, last_shard, text, col(prior_hits_column)).drop(
        join_key, prior_hits_column
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_bytes: int | None = None,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Append columns describing each document's overlap with the benchmark ``items``.

    - ``n_words``, ``n_hit``: the number of normalised words, and how many a matched window covers.
    - ``item_ids``: the ids of the items with a matched window, as sorted strings.
    - ``hit_spans``: the contiguous spans of matched words, as word and code point offsets,
      zero-based and end-exclusive.
    - ``contaminated``: at least one word matches, and at least one in every ``words_per_hit``.

    List both the question and the answer in ``item_text_columns``; windows never span columns. A
    null or empty text has no words, so it never matches, as a document or as an item. Items with
    the same id count once; an item with a null id still matches but is omitted from ``item_ids``.

    The size of the windows is measured before they are broadcast. Above ``automaton_bytes``
    (default: ``automaton_budget``), they are sharded across several automata, which scan the
    corpus sequentially with the same result. Texts are shuffled only in that case, at most once,
    when the hits from the earlier scans are too large to broadcast.
    """
    if automaton_bytes is None:
        automaton_bytes = automaton_budget(docs.sparkSession)
    if window_words < 1 or automaton_bytes < 1:
        raise SpecError(
            "a window needs at least one word, and an automaton at least one byte"
        )
    windows_df = benchmark_windows(
        items, item_id_column, item_text_columns, window_words
    )
    measured = save_measured(windows_df, materialize)
    n_shards = max(math.ceil(measured.size / automaton_bytes), 1)
    shard_id = pmod(xxhash64("item_id", "window"), n_shards)
    shards = [measured.frame.filter(shard_id == i) for i in range(n_shards)]
    scanned_df = _scan_shards(docs, shards, bytes_or_empty(text_column))
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * words_per_hit >= col("n_words")
    )
    return with_struct_fields(
        scanned_df, struct(is_contaminated.alias("contaminated")), ["contaminated"]
    )
