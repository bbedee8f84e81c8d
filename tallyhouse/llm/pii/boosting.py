"""Gradient-boosted trees on integer features, trained in NumPy and scored as a Spark expression."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit

from tallyhouse.llm.expressions import nested_literal

# L2 regularization: shrinks the value of leaves with few or already well-predicted examples.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node n has children 2n + 1 and 2n + 2.

    An example goes to the right child if its feature exceeds the node's threshold in `limits`.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    intercept: float = 0.0

    @property
    def depth(self) -> int:
        return self.features.shape[1].bit_length()

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of features."""
        tree_ids = np.arange(len(self.leaves))
        row_ids = np.arange(len(examples))[:, None]
        nodes = np.zeros((len(examples), len(tree_ids)), np.int64)
        for _ in range(self.depth):
            goes_right = (
                examples[row_ids, self.features[tree_ids, nodes]]
                > self.limits[tree_ids, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return self.intercept + self.leaves[
            tree_ids, nodes - self.features.shape[1]
        ].sum(axis=1)

    def probability(self, features: Column) -> Column:
        """Build a Spark expression for the predicted probability of a feature array."""
        trees = nested_literal(
            [
                {
                    "features": split_features.tolist(),
                    "limits": thresholds.tolist(),
                    "leaves": leaves.tolist(),
                }
                for split_features, thresholds, leaves in zip(
                    self.features, self.limits, self.leaves
                )
            ],
            "array<struct<features array<int>, limits array<int>, leaves array<double>>>",
        )

        def predict_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                goes_right = features[tree["features"][node]] > tree["limits"][node]
                return 2 * node + 1 + goes_right.cast("int")

            leaf_node = aggregate(lit([0] * self.depth), lit(0), select_child)
            return tree["leaves"][leaf_node - self.features.shape[1]]

        margin = aggregate(
            trees, lit(self.intercept), lambda acc, tree: acc + predict_tree(tree)
        )
        return 1 / (1 + exp(-margin))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each as a Newton step on the logistic loss (Friedman et al., 2000)."""
    binned_features = [np.unique(column, return_inverse=True) for column in examples.T]
    features, thresholds = np.zeros((2, trees, 2**depth - 1), np.int64)
    leaves = np.zeros((trees, 2**depth))
    margins = np.zeros(len(labels))
    row_ids = np.arange(len(labels))
    for tree in range(trees):
        probabilities = sigmoid(margins)
        gradient_stats = np.array(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        nodes = np.zeros(len(labels), np.int64)
        for level in range(depth):
            split_features, split_thresholds = _find_best_splits(
                binned_features, nodes, 2**level, gradient_stats
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_slice], thresholds[tree, level_slice] = (
                split_features,
                split_thresholds,
            )
            nodes = 2 * nodes + (
                examples[row_ids, split_features[nodes]] > split_thresholds[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, stat, 2**depth) for stat in gradient_stats
        )
        leaves[tree] = learning_rate * residual_sum / (hessian_sum + LEAF_PENALTY)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves)


def calibrate(
    model: BoostedTrees, examples: np.ndarray, labels: np.ndarray
) -> BoostedTrees:
    """Calibrate the margins on held-out examples using Platt scaling (Platt, 1999)."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([model.margins(examples), np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    scale, shift = coefficients.tolist()
    return replace(
        model, leaves=model.leaves * scale, intercept=model.intercept * scale + shift
    )


def _find_best_splits(
    binned_features: list[tuple[np.ndarray, np.ndarray]],
    nodes: np.ndarray,
    num_nodes: int,
    gradient_stats: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    gains, thresholds = [], []
    for values, bins in binned_features:
        flat_bins = nodes * len(values) + bins
        histograms = np.array(
            [
                np.bincount(flat_bins, stat, num_nodes * len(values))
                for stat in gradient_stats
            ]
        )
        left_sums = histograms.reshape(2, num_nodes, -1).cumsum(axis=2)
        gain = sum(
            residual**2 / (hessian + LEAF_PENALTY)
            for residual, hessian in (left_sums, left_sums[..., -1:] - left_sums)
        )
        gains.append(gain.max(axis=1))
        thresholds.append(values[gain.argmax(axis=1)])
    best_features = np.argmax(gains, axis=0)
    return best_features, np.array(thresholds)[best_features, np.arange(num_nodes)]
