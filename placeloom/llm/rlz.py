"""Relative Lempel-Ziv (RLZ) parsing of a block of words against an indexed reference block."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, repeat
from os.path import commonprefix

from placeloom.llm.words import merge_spans

_UNKNOWN_WORD_CODE = "\0"


class ReferenceBlock:
    """A suffix array over a block of words, with each word encoded as a single character."""

    def __init__(self, words: Sequence[bytes]):
        self._codes = dict(zip(dict.fromkeys(words), map(chr, count(1))))
        encoded = self._encode(words)
        self._suffixes = sorted(encoded[start:] for start in range(len(encoded)))

    def _encode(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._codes.get, words, repeat(_UNKNOWN_WORD_CODE)))

    def _longest_prefix(self, encoded: str) -> int:
        index = bisect_left(self._suffixes, encoded)
        neighbours = self._suffixes[max(index - 1, 0) : index + 1]
        return max(len(commonprefix([encoded, suffix])) for suffix in neighbours)

    def _holds(self, encoded: str) -> bool:
        index = bisect_left(self._suffixes, encoded)
        return index < len(self._suffixes) and self._suffixes[index].startswith(encoded)

    def _factors(self, encoded: str) -> Iterator[tuple[int, int]]:
        """Greedily factorize a run of known words into its longest matches in the reference."""
        start = 0
        while start < len(encoded):
            end = start + self._longest_prefix(encoded[start:])
            yield start, end
            start = end

    def _long_matches(self, encoded: str, window: int) -> Iterator[tuple[int, int]]:
        """Yield factors of at least ``window`` words, plus matching windows that cross factors.

        A matching window that is not contained in any factor must start in the last ``window - 1``
        words of one, so checking those positions at each boundary finds all remaining matches.
        """
        for start, end in self._factors(encoded):
            if end - start >= window:
                yield start, end
            for pos in range(
                max(start, end - window) + 1, min(end, len(encoded) - window + 1)
            ):
                if self._holds(encoded[pos : pos + window]):
                    yield pos, pos + window

    def copied_windows(
        self, words: Sequence[bytes], window: int
    ) -> list[tuple[int, int]]:
        """Return the ranges of positions that start a ``window``-word match with the reference."""
        start_spans, offset = [], 0
        # A word missing from the reference is a literal, so no factor can span it.
        for known_run in self._encode(words).split(_UNKNOWN_WORD_CODE):
            if len(known_run) >= window:
                matches = self._long_matches(known_run, window)
                start_spans += [
                    (offset + start, offset + end - window + 1)
                    for start, end in matches
                ]
            offset += len(known_run) + 1
        return merge_spans(start_spans)
