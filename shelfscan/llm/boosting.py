"""Gradient-boosted trees (Friedman 2001), fitted to a small table and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from shelfscan.functions.columns import sum_of

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Tree:
    """A tree node. ``value`` is the prediction of a leaf, or the inclusive upper bound for a split's left child."""

    value: float
    feature: int = 0
    children: tuple[Tree, ...] = ()

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        """Return the leaf value for each row."""
        if not self.children:
            return self.value
        return np.where(
            features[:, self.feature] <= self.value,
            *(child.predict(features) for child in self.children),
        )

    def column(self, features: Sequence[Column]) -> Column | float:
        """Build the tree's prediction as nested CASE expressions."""
        if not self.children:
            return self.value
        left, right = (child.column(features) for child in self.children)
        return when(features[self.feature] <= self.value, left).otherwise(right)


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log odds of label 1 are ``slope`` times the sum of its trees, plus ``shift``."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        max_depth: int,
        learning_rate: float,
    ) -> BoostedTrees:
        """Fit trees sequentially, each taking a Newton step on the current ensemble's cross-entropy loss."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += trees[-1].predict(features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with probabilities calibrated on held-out rows by Platt scaling (Platt 1999)."""
        design_matrix = np.column_stack([self._margins(features), np.ones(len(labels))])
        num_positives = labels.sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        weights = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(design_matrix @ weights)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        return BoostedTrees(self.trees, *weights.tolist())

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.slope * self._margins(features) + self.shift)

    def column(self, features: Sequence[Column]) -> Column:
        """Build a column expression for the probability of label 1, given one column per feature."""
        margin = sum_of(lit(tree.column(features)) for tree in self.trees)
        return 1 / (1 + exp(-(margin * self.slope + self.shift)))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(features) for tree in self.trees), np.zeros(len(features))
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + L2_REGULARIZATION) + MIN_SPLIT_GAIN
    best_split = None
    for feature in range(features.shape[1] if max_depth else 0):
        values, bin_indices = np.unique(features[:, feature], return_inverse=True)
        left_residual, left_hessian = (
            np.cumsum(np.bincount(bin_indices, weights))[:-1]
            for weights in (residuals, hessians)
        )
        scores = left_residual**2 / (left_hessian + L2_REGULARIZATION) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + L2_REGULARIZATION)
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (feature, values[scores.argmax()].item())
    if best_split is None:
        return Tree(
            float(learning_rate * residual_sum / (hessian_sum + L2_REGULARIZATION))
        )
    feature, threshold = best_split
    child_masks = features[:, feature] <= threshold, features[:, feature] > threshold
    children = tuple(
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in child_masks
    )
    return Tree(threshold, feature, children)
