"""A word-level Aho-Corasick automaton, stored in three flat arrays.

Each state takes 16 bytes and represents a word rather than a byte, so an automaton over a million
benchmark n-grams is small enough to broadcast.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Word ids start at 1. This id is reserved for words that appear in no pattern.
UNKNOWN = 0

_ROOT = 0
_LANE_WORDS = 128


class WordAutomaton:
    """Multi-pattern matcher built from concatenated word ids and pattern lengths (at least 1).

    States are numbered in breadth-first order, which keeps their (parent, word) keys sorted.
    ``accepting`` holds the final state of each pattern; identical patterns share a state.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self._base = np.int64(words.max(initial=UNKNOWN)) + 1
        self._longest = int(lengths.max(initial=1))
        self.accepting = np.full(len(lengths), _ROOT, np.int32)
        starts = np.cumsum(lengths) - lengths
        levels = [np.array([-1])]
        for depth in range(self._longest):
            active = np.flatnonzero(lengths > depth)
            edges = self.accepting[active] * self._base + words[starts[active] + depth]
            keys, key_indices = np.unique(edges, return_inverse=True)
            self.accepting[active] = sum(map(len, levels)) + key_indices
            levels.append(keys)
        self._keys = np.concatenate(levels)
        self._level_ends = np.cumsum([len(level) for level in levels])

        # A state's output is the longest pattern that ends there, or the root if there is none.
        self._failure, self._output = np.full((2, len(self._keys)), _ROOT, np.int32)
        self._output[self.accepting] = self.accepting
        for level in (slice(*bounds) for bounds in pairwise(self._level_ends[1:])):
            parents, last_words = np.divmod(self._keys[level], self._base)
            self._failure[level] = self._step(self._failure[parents], last_words)
            direct = self._output[level]
            inherited = self._output[self._failure[level]]
            self._output[level] = np.where(direct != _ROOT, direct, inherited)

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links where no edge matches."""
        next_states = np.full(len(states), _ROOT, np.int32)
        pending = np.flatnonzero(words != UNKNOWN)
        states = states[pending]
        while len(pending):
            edges = states * self._base + words[pending]
            targets = np.searchsorted(self._keys, edges, side="right") - 1
            has_edge = self._keys[targets] == edges
            next_states[pending[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states

    def _states(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends on at most as many words as the longest pattern has. The scan is therefore
        vectorised over many lanes, each overlapping the previous one enough to cover that context.
        """
        overlap = self._longest - 1
        padded = np.pad(words, (overlap, _LANE_WORDS), constant_values=UNKNOWN)
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS]
        visited = [np.full(len(lanes), _ROOT, np.int32)]
        for column in lanes.T:
            visited.append(self._step(visited[-1], column))
        return np.column_stack(visited[-_LANE_WORDS:]).ravel()[: len(words)]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return a (start, exclusive end, accepting state) row per match, sorted by start."""
        states = self._states(words)
        ends = np.arange(1, len(words) + 1)
        batches = []
        while not batches or len(states):
            outputs = self._output[states]
            ends = ends[outputs != _ROOT]
            outputs = outputs[outputs != _ROOT]
            depths = np.searchsorted(self._level_ends, outputs, side="right")
            batches.append(np.column_stack([ends - depths, ends, outputs]))
            states = self._failure[outputs]
        matches = np.concatenate(batches)
        return matches[np.argsort(matches[:, 0], kind="stable")]
