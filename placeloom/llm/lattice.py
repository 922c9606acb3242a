"""Vectorised lattices that sum over all segmentations of words into vocabulary pieces."""

from collections.abc import Sequence

import numpy as np


class PieceTrie:
    """An array-backed trie of vocabulary pieces, for vectorised lookup from every text position."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        # Breadth-first order keeps the (parent node, last byte) keys sorted for binary search.
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {b"": -1} | {
            prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self._keys = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes]
        )
        self._pieces = np.array(
            [piece_ids.get(prefix, -1) for prefix in sorted_prefixes], np.int32
        )

    def occurrences(
        self, text: np.ndarray, max_lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, end and piece id of each match no longer than ``max_lengths[start]``."""
        starts = np.flatnonzero(max_lengths)
        nodes = np.full(len(starts), -1)
        matches = []
        length = 0
        while not matches or len(starts):
            keys = nodes * 256 + text[starts + length]
            nodes = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            length += 1
            is_prefix = self._keys[nodes] == keys
            is_piece = is_prefix & (self._pieces[nodes] >= 0)
            matches.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length,
                    self._pieces[nodes[is_piece]],
                )
            )
            can_extend = is_prefix & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A graph over a batch of words, with a node per byte boundary and an edge per matching piece.

    ``piece`` and ``word`` hold each edge's piece id and word index. Weights are log-probabilities
    with one row per edge and one column per model.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        node_counts = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._last = np.cumsum(node_counts) - 1
        node_to_word = np.repeat(np.arange(len(words)), node_counts)
        self._ahead = self._last[node_to_word] - np.arange(len(node_to_word))
        self._behind = node_counts[node_to_word] - 1 - self._ahead
        text = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        self._start, self._end, self.piece = trie.occurrences(text, self._ahead)
        self.word = node_to_word[self._start]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's start and end byte offsets within its word."""
        return self._behind[self._start], self._behind[self._end]

    @staticmethod
    def _sweep(
        sources: np.ndarray, targets: np.ndarray, depth: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return, for each node, the log-sum-exp of the scores of all paths from its depth-0 node."""
        totals = np.zeros((len(depth), weights.shape[1]))
        by_target = np.argsort(targets, kind="stable")
        target_depths = depth.astype(np.min_scalar_type(depth.max()))[
            targets[by_target]
        ]
        order = by_target[np.argsort(target_depths, kind="stable")]
        for edges in np.split(order, np.cumsum(np.bincount(target_depths)))[1:-1]:
            edge_targets = targets[edges]
            group_starts = np.flatnonzero(np.diff(edge_targets, prepend=-1))
            path_scores = totals.take(sources[edges], axis=0) + weights.take(
                edges, axis=0
            )
            totals[edge_targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return totals

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-probability over all segmentations, using the forward algorithm."""
        return self._sweep(self._start, self._end, self._behind, weights)[self._last]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the probability that a word's segmentation uses each edge, using forward-backward."""
        forward = self._sweep(self._start, self._end, self._behind, weights)
        backward = self._sweep(self._end, self._start, self._ahead, weights)
        edge_scores = forward[self._start] + weights + backward[self._end]
        return np.exp(edge_scores - forward[self._last][self.word])
