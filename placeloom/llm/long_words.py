"""Marginalize over all segmentations of an arbitrarily long word using bounded-size lattices.

Checkpoints are placed at regular byte intervals. In every segmentation, exactly one of a few
candidate pieces (a *bridge*) covers each checkpoint, and the segment between two bridges can be
scored as an ordinary short word. Forward values are propagated from one checkpoint's bridges to the
next using those segment probabilities, so each segmentation is counted exactly once.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np

from placeloom.llm.lattice import Lattice, PieceTrie

CHECKPOINT_INTERVAL = 256

_CHECKPOINTS_PER_BATCH = 48


class _Bridge(NamedTuple):
    start: int
    end: int
    piece: int | None


def _forward_step(values: np.ndarray, step: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(values[:, None] + step, axis=0)


class LongWord:
    """A word and its bridges. ``piece_log_probs`` has a row per piece and a column per model."""

    def __init__(self, trie: PieceTrie, word: bytes):
        self._trie, self._word = trie, word
        interval = max(CHECKPOINT_INTERVAL, 2 * trie.longest)
        batches = batched(range(interval, len(word), interval), _CHECKPOINTS_PER_BATCH)
        interior = [
            bridges
            for checkpoints in batches
            for bridges in self._bridges_at(checkpoints)
        ]
        self._bridges = [
            [_Bridge(0, 0, None)],
            *interior,
            [_Bridge(len(word), len(word), None)],
        ]

    def _bridges_at(self, checkpoints: tuple[int, ...]) -> list[list[_Bridge]]:
        radius = self._trie.longest
        lattice = Lattice(
            self._trie, [self._word[i - radius : i + radius] for i in checkpoints]
        )
        starts, ends = (offsets - radius for offsets in lattice.spans())
        edges = np.column_stack([lattice.word, starts, ends, lattice.piece])
        bridges = [[] for _ in checkpoints]
        for idx, start, end, piece in edges[(starts <= 0) & (ends > 0)].tolist():
            bridges[idx].append(
                _Bridge(checkpoints[idx] + start, checkpoints[idx] + end, piece)
            )
        return bridges

    def _between(self, sources: list[_Bridge], targets: list[_Bridge]) -> list[bytes]:
        return [
            self._word[left.end : right.start] for left in sources for right in targets
        ]

    def _steps(self, piece_log_probs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the transition log-weights between the bridges of consecutive checkpoints.

        Each weight covers the segment between two bridges plus the target bridge's piece.
        """
        for batch in batched(pairwise(self._bridges), _CHECKPOINTS_PER_BATCH):
            segments = list(
                {segment for pair in batch for segment in self._between(*pair)}
            )
            lattice = Lattice(self._trie, segments)
            log_probs = dict(
                zip(segments, lattice.log_probabilities(piece_log_probs[lattice.piece]))
            )
            for sources, targets in batch:
                segment_scores = [
                    log_probs[segment] for segment in self._between(sources, targets)
                ]
                bridge_scores = (
                    0
                    if targets[0].piece is None
                    else piece_log_probs[[b.piece for b in targets]]
                )
                yield np.reshape(
                    segment_scores, (len(sources), len(targets), -1)
                ) + bridge_scores

    def log_probabilities(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return the word's log-probability under each model."""
        return reduce(_forward_step, self._steps(piece_log_probs), np.zeros((1, 1)))[0]

    def expected_parts(
        self, piece_log_probs: np.ndarray
    ) -> Iterator[tuple[bytes | int, float]]:
        """Yield the expected count of each segment and bridge piece under a single model."""
        steps = list(self._steps(piece_log_probs))
        initial = np.zeros((1, 1))
        forward = list(accumulate(steps, _forward_step, initial=initial))
        backward_steps = [step.swapaxes(0, 1) for step in reversed(steps)]
        backward = list(accumulate(backward_steps, _forward_step, initial=initial))[
            ::-1
        ]
        for i, (sources, targets) in enumerate(pairwise(self._bridges)):
            posteriors = np.exp(
                forward[i][:, None] + steps[i] + backward[i + 1] - forward[-1]
            )
            yield from zip(self._between(sources, targets), posteriors.ravel())
            if targets[0].piece is not None:
                yield from zip(
                    [b.piece for b in targets], posteriors.sum(axis=0).ravel()
                )
