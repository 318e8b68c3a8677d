"""Array-backed gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
# L2 regularization: added to a node's Hessian sum to shrink the values of small leaves towards 0.
L2_PENALTY = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees in heap order, one tree per row of each array.

    From node ``n`` a sample goes to ``2n + 1``, or to ``2n + 2`` if its value of ``features[n]``
    is above ``thresholds[n]``. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorized, level-by-level tree traversal."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _fit_leaf(grad_sum, hess_sum, bounds: tuple[float, float]) -> tuple:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    value = np.clip(-grad_sum / (hess_sum + L2_PENALTY), *bounds)
    return value, -value * (grad_sum + 0.5 * (hess_sum + L2_PENALTY) * value)


def _find_best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
) -> tuple[int, int, float] | None:
    """Return the best split's feature, threshold bin and child-value midpoint; None if no gain."""
    flat_bins = (bins + BINS * np.arange(len(constraints))).ravel()
    histograms = [
        np.bincount(flat_bins, row.repeat(len(constraints)), BINS * len(constraints))
        for row in grad_hess
    ]
    left_sums = np.reshape(histograms, (2, -1, BINS)).cumsum(axis=2)
    totals = left_sums[:, :, -1:]
    (left, left_gain), (right, right_gain) = _fit_leaf(*left_sums, bounds), _fit_leaf(
        *(totals - left_sums), bounds
    )
    gains = left_gain + right_gain - _fit_leaf(*totals, bounds)[1]
    gains[constraints[:, None] * (right - left) < 0] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (*best, (left[best] + right[best]) / 2) if gains[best] > 1e-9 else None


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, constraints: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit a tree and return its split features, threshold bins, leaf values and each sample's leaf.

    A split on a constrained feature bounds its two subtrees to opposite sides of the midpoint of
    the child values. This keeps the tree monotonic regardless of deeper splits.
    """
    n_internal = 2**depth - 1
    features = np.zeros(n_internal, np.intp)
    split_bins = np.full(n_internal, BINS - 1)
    nodes = np.zeros(len(bins), np.intp)
    bounds = [(-np.inf, np.inf)]
    for node in range(n_internal):
        rows, (lower, upper) = np.flatnonzero(nodes == node), bounds[node]
        child_bounds = [(lower, upper)] * 2
        if split := _find_best_split(
            bins[rows], grad_hess[:, rows], constraints, bounds[node]
        ):
            features[node], split_bins[node], midpoint = split
            if direction := constraints[features[node]]:
                child_bounds = [(lower, midpoint), (midpoint, upper)][::direction]
        bounds += child_bounds
        nodes[rows] = 2 * node + 1 + (bins[rows, features[node]] > split_bins[node])
    leaf_sums = [
        np.bincount(nodes - n_internal, row, n_internal + 1) for row in grad_hess
    ]
    return (
        features,
        split_bins,
        _fit_leaf(*leaf_sums, np.transpose(bounds[n_internal:]))[0],
        nodes - n_internal,
    )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    n_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.25,
) -> GradientBoostedTrees:
    """Fit binary ``labels`` using Newton boosting with logistic loss on quantile-binned features.

    ``monotone_constraints`` has one entry per feature: 1 makes the probability non-decreasing in
    that feature, -1 non-increasing, and 0 unconstrained. With no samples, the model predicts 0.5.
    """
    bin_edges = np.full((len(monotone_constraints), BINS), np.inf)
    if len(samples):
        bin_edges[:, :-1] = np.quantile(samples, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), bias), []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        grad_hess = np.stack([probs - labels, probs * (1 - probs)])
        features, split_bins, leaf_values, leaf_indices = _grow_tree(
            bins, grad_hess, monotone_constraints, depth
        )
        margins += learning_rate * leaf_values[leaf_indices]
        trees.append(
            (features, bin_edges[features, split_bins], learning_rate * leaf_values)
        )
    return GradientBoostedTrees(*map(np.stack, zip(*trees, strict=True)), bias)
