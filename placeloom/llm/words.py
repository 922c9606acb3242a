"""Word tokenization of UTF-8 text, and helpers for word spans.

*Whitespace-delimited* words are split on ASCII whitespace, as with ``bytes.split``.
*Normalized* words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


def folded_words(text: bytes) -> list[bytes]:
    """Split a text into normalized words."""
    return text.translate(_NORMALIZATION_TABLE).split()


def batch_whitespace_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of whitespace-delimited words and each word's source text index."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = tokens.flatten().view(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def batch_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of normalized words and each word's source text index."""
    normalized = [text.translate(_NORMALIZATION_TABLE) for text in texts.to_pylist()]
    return batch_whitespace_words(pa.array(normalized, pa.binary()))


def normalized_words_column(text: Column) -> Column:
    """Split a text column into an array of normalized words."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(NORMALIZED_WORD_PATTERN), 0)


def join_with_padding(words: Iterable[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so substring searches match whole words."""
    return b" %b " % b" ".join(words)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. Ends are exclusive."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
