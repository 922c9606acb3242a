"""Exact word, line, character and repetition counts for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placeloom.llm.words import WHITE_SPACE, batch_whitespace_words

SYMBOLS = b"#*$%&|<>"

_SENTENCE_ENDS = (b".", b"?", b"!", b'"')
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Disjoint byte sets. A non-ASCII character is counted by its leading byte, as a lowercase letter.
_CHAR_CLASSES = {
    "uncounted": WHITE_SPACE.encode() + _CONTINUATION_BYTES,
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_small_letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if code in members
        ),
        len(_CHAR_CLASSES),
    )
    for code in range(256)
)


class Statistics(NamedTuple):
    """Arrays with one count per text. Words are split on whitespace, and lines on line feeds."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_repeat_words: np.ndarray
    n_doubled_words: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_ended_lines: np.ndarray
    n_symbols: np.ndarray
    n_capitals: np.ndarray
    n_small_letters: np.ndarray
    n_digits: np.ndarray
    n_exclamations: np.ndarray


def _codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated_trigram_mask(
    word_codes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag the words that belong to a word trigram occurring more than once in the same text."""
    bigram_codes = _codes(word_codes[:-1] * len(word_codes) + word_codes[1:])
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_codes = bigram_codes[starts] * len(word_codes) + word_codes[starts + 2]
    order = np.argsort(trigram_codes, kind="stable")
    trigram_codes = trigram_codes[order]
    starts = starts[order]
    duplicates = np.flatnonzero(
        (np.diff(trigram_codes) == 0) & (np.diff(text_indices[starts]) == 0)
    )
    mask = np.zeros(len(word_codes), bool)
    mask[starts[np.append(duplicates, duplicates + 1), None] + np.arange(3)] = True
    return mask


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_ended_lines = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_ended_lines


def _character_counts(text: bytes) -> list[int]:
    n_ignored, *class_counts = map(
        text.translate(_BYTE_TO_CHAR_CLASS).count, range(len(_CHAR_CLASSES))
    )
    return [len(text) - n_ignored, *class_counts]


def text_statistics(texts: pa.Array) -> Statistics:
    """Compute statistics for a non-empty batch of UTF-8 texts. Blank lines are not counted."""
    words, text_indices = batch_whitespace_words(texts)
    word_codes = _codes(words)
    text_list = texts.to_pylist()
    is_doubled = (np.diff(word_codes) == 0) & (np.diff(text_indices) == 0)
    word_chars, *class_counts = np.array(
        list(map(_character_counts, text_list)), np.int64
    ).T
    n_lines, n_dup_lines, n_ended_lines = np.array(
        list(map(_line_counts, text_list)), np.int64
    ).T
    return Statistics(
        n_words=np.bincount(text_indices, minlength=len(text_list)),
        word_chars=word_chars,
        n_repeat_words=np.bincount(
            text_indices[_repeated_trigram_mask(word_codes, text_indices)],
            minlength=len(text_list),
        ),
        n_doubled_words=np.bincount(
            text_indices[1:][is_doubled], minlength=len(text_list)
        ),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_ended_lines=n_ended_lines,
        **dict(zip(list(_CHAR_CLASSES)[1:], class_counts)),
    )
