"""A linear-chain conditional random field with two labels, 0 and 1.

Sequences are concatenated into one array; ``positions`` gives each item's index in its sequence.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip log-odds so that the odds, and products of a few of them, do not overflow float64.
_MAX_LOG_ODDS = 60.0
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def chain_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each item's index within its sequence, given the sequence lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _forward_filter(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each item's label distribution, conditioned on the sequence up to that item.

    The forward recursion is a product of 2 x 2 matrices, computed with a parallel prefix scan, so
    a sequence of a million items takes twenty vectorised passes instead of a million.
    """
    products = (
        np.where(positions[:, None, None] > 0, transitions, 1.0) * emissions[:, None, :]
    )
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        left = products[active - stride]
        right = products[active]
        combined = left[:, :, :1] * right[:, :1, :] + left[:, :, 1:] * right[:, 1:, :]
        products[active] = combined / (combined[:, :1, :1] + combined[:, :1, 1:])
        stride *= 2
        active = active[positions[active] >= stride]
    return products[:, 0] / products[:, 0].sum(axis=1, keepdims=True)


class InferenceResult(NamedTuple):
    """Per-item marginals for label 1, expected transition counts, and the log normaliser."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_normaliser: float


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature weights for label 1 and label-to-label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each item's clipped emission score for label 1, ignoring transitions."""
        return np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def infer(self, features: np.ndarray, lengths: np.ndarray) -> InferenceResult:
        """Run forward-backward over sequences of the given lengths."""
        emissions = np.column_stack(
            [np.ones(len(features)), np.exp(self.log_odds(features))]
        )
        transitions = np.exp(np.clip(self.transitions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        positions = chain_positions(lengths)
        forward = _forward_filter(emissions, transitions, positions)
        backward = _forward_filter(
            emissions[::-1], transitions.T, chain_positions(lengths[::-1])
        )[::-1]

        non_initial = np.flatnonzero(positions)
        predicted = np.ones_like(forward)
        predicted[non_initial] = forward[non_initial - 1] @ transitions
        unnormalised = predicted * backward
        totals = unnormalised.sum(axis=1)
        expected_counts = transitions * (
            forward[non_initial - 1].T
            @ (backward[non_initial] / totals[non_initial, None])
        )
        log_normaliser = np.log((predicted * emissions).sum(axis=1)).sum()
        return InferenceResult(
            unnormalised[:, 1] / totals, expected_counts, log_normaliser
        )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS and a backtracking line search, starting from zero."""
    point = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(iterations):
        if np.abs(gradient).max() < _TOLERANCE:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = step + delta_x * (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            )
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
            if np.abs(step).max() < _TOLERANCE:
                return point
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    iterations: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood with L2 strength ``penalty``."""
    non_initial = np.flatnonzero(chain_positions(lengths))
    observed_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    scale = 1 / max(len(labels), 1)

    def build_crf(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        crf = build_crf(parameters)
        result = crf.infer(features, lengths)
        gold_score = crf.log_odds(features) @ labels + parameters[-4:] @ observed_counts
        value = (
            result.log_normaliser - gold_score + penalty * (parameters @ parameters) / 2
        )
        weight_grad = (result.marginals - labels) @ features
        gradient = (
            np.r_[weight_grad, result.transitions.ravel() - observed_counts]
            + penalty * parameters
        )
        return value * scale, gradient * scale

    return build_crf(_minimise_lbfgs(loss, features.shape[1] + 4, iterations))
