"""Gradient-boosted binary classification trees with monotonic constraints, in flat node arrays.

Each tree takes a Newton step on the logistic loss and finds splits from feature histograms. A split
on a constrained feature must order its two child values as the constraint requires. Their midpoint
then bounds the values in both subtrees, so that no deeper split can violate the constraint.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from placeloom.errors import SpecError

RISING, FREE, FALLING = 1, 0, -1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree growth and regularisation."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 5
    bins: int = 128

    def __post_init__(self):
        if min(self.trees, self.min_leaf_rows, self.bins - 1) < 1 or self.penalty <= 0:
            raise SpecError(
                "boosting needs a tree, two bins, a row per leaf and a penalty above 0"
            )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees. A row goes ``right`` if its ``feature`` exceeds the ``threshold``.

    Leaves point to themselves, so all rows can traverse all trees in ``depth`` vectorised steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values > self.threshold[nodes], self.right[nodes], self.left[nodes]
            )
        return _logistic(self.bias + self.value[nodes].sum(axis=1))


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle: float


class _TreeBuilder:
    """Training state: the binned rows, their margins, and the nodes of the trees built so far."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        trends: np.ndarray,
        params: BoostingParams,
    ):
        self._labels = labels
        self._trends = trends
        self._settings = params
        self._edges = [self._edges_of(column) for column in features.T]
        self._bins = np.column_stack(
            list(map(np.searchsorted, self._edges, features.T))
        )
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self._margins = np.full(len(labels), self.bias)
        self.nodes: list[tuple] = []

    def _edges_of(self, values: np.ndarray) -> np.ndarray:
        """Return quantile bin edges, placed midway between adjacent distinct values."""
        sorted_values = np.sort(values)
        distinct = np.unique(values)
        ranks = np.arange(1, self._settings.bins) * len(values) // self._settings.bins
        lower_idx = np.unique(
            np.searchsorted(distinct, sorted_values[ranks[ranks < len(values)]])
        )
        lower_idx = lower_idx[lower_idx + 1 < len(distinct)]
        return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2

    def _step(self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple) -> tuple:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        regularized_hessian = hessian + self._settings.penalty
        value = np.clip(-gradient / regularized_hessian, *bounds)
        return value, -(gradient + regularized_hessian * value / 2) * value

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple
    ) -> _Split | None:
        n_features = len(self._trends)
        n_bins = self._settings.bins
        bin_ids = (self._bins[rows] + np.arange(n_features) * n_bins).ravel()
        histograms = [
            np.bincount(bin_ids, stat.repeat(n_features), n_features * n_bins)
            for stat in stats
        ]
        left = np.reshape(histograms, (len(stats), n_features, n_bins)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            self._step(*s[:2], bounds) for s in (left, right)
        )
        gain = left_gain + right_gain - self._step(*stats[:2].sum(axis=1), bounds)[1]
        gain[np.minimum(left[2], right[2]) < self._settings.min_leaf_rows] = 0
        gain[self._trends[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            _Split(*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-9
            else None
        )

    def grow(
        self, rows: np.ndarray, depth: int, bounds: tuple = (-np.inf, np.inf)
    ) -> int:
        """Build a tree over ``rows``, add its leaf values to their margins, and return its root."""
        predicted = _logistic(self._margins[rows])
        node = len(self.nodes)
        gradients = predicted - self._labels[rows]
        hessians = predicted * (1 - predicted)
        stats = np.array([gradients, hessians, np.ones(len(rows))])
        value, _ = self._step(gradients.sum(), hessians.sum(), bounds)
        self.nodes.append((0, np.inf, node, node, self._settings.learning_rate * value))
        if not depth or not (split := self._best_split(rows, stats, bounds)):
            self._margins[rows] += self._settings.learning_rate * value
            return node
        lower = (bounds[0], split.middle)
        upper = (split.middle, bounds[1])
        child_bounds = {
            RISING: (lower, upper),
            FREE: (bounds, bounds),
            FALLING: (upper, lower),
        }
        left_bounds, right_bounds = child_bounds[self._trends[split.feature]]
        goes_left = self._bins[rows, split.feature] <= split.last_left_bin
        left = self.grow(rows[goes_left], depth - 1, left_bounds)
        right = self.grow(rows[~goes_left], depth - 1, right_bounds)
        threshold = self._edges[split.feature][split.last_left_bin]
        self.nodes[node] = (split.feature, threshold, left, right, 0.0)
        return node


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trends: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees with a constraint per feature: ``RISING``, ``FALLING`` or ``FREE``.

    With no training rows, every predicted probability is 0.5.
    """
    builder = _TreeBuilder(features, labels, np.asarray(trends), params)
    roots = [
        builder.grow(np.arange(len(labels)), params.depth) for _ in range(params.trees)
    ]
    return Forest(
        *map(np.array, zip(*builder.nodes)), np.array(roots), params.depth, builder.bias
    )
