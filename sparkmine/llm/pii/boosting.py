"""Gradient-boosted trees that are trained on a bounded sample and evaluated as a SQL expression.

A ``pyspark.ml`` model scores rows, so a document's spans would have to be exploded, scored and shuffled back to their
text. These trees are embedded in a literal instead, so spans can be scored in place within an array column.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sequence

from sparkmine.functions.literals import typed_literal
from sparkmine.functions.reuse import bind
from sparkmine.llm.calibration import sigmoid

_MAX_SPLIT_THRESHOLDS = 32
_LEAF_PENALTY = 1.0
_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order: node ``n`` routes to ``2n + 2`` above its threshold, else to ``2n + 1``."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to the predicted log-odds."""

    trees: list[Tree]
    depth: int

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        rounds: int = 50,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss, with histogram-based split finding."""
        thresholds = [
            np.unique(
                np.quantile(np.unique(column), np.linspace(0, 1, _MAX_SPLIT_THRESHOLDS))
            )
            for column in inputs.T
        ]
        bins = np.stack(
            [
                bin_edges.searchsorted(column)
                for bin_edges, column in zip(thresholds, inputs.T)
            ],
            axis=1,
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(rounds):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            nodes, splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                features, split_bins = _find_best_splits(
                    bins, nodes, 1 << level, gradients, hessians
                )
                splits += zip(features.tolist(), split_bins.tolist())
                nodes = 2 * nodes + (
                    bins[np.arange(len(nodes)), features[nodes]] > split_bins[nodes]
                )
            grad_sums, hess_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (gradients, hessians)
            )
            leaves = -learning_rate * grad_sums / (hess_sums + _LEAF_PENALTY)
            margins += leaves[nodes]
            split_thresholds = [
                float(thresholds[feature].take(split_bin, mode="clip"))
                for feature, split_bin in splits
            ]
            trees.append(
                Tree(
                    [feature for feature, _ in splits],
                    split_thresholds,
                    leaves.tolist(),
                )
            )
        return cls(trees, depth)

    def log_odds(self, inputs: Column) -> Column:
        """Predict the log-odds for a feature array by summing its leaf values across all trees."""

        def leaf_value(values: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            leaf_node = aggregate(sequence(lit(1), lit(self.depth)), lit(0), descend)
            return tree["leaves"][leaf_node - ((1 << self.depth) - 1)]

        trees = typed_literal(list(map(asdict, self.trees)), _TREES_SCHEMA)
        return bind(
            inputs,
            lambda values: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + leaf_value(values, tree)
            ),
        )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as a feature index and the last bin of the left child."""
    shape = (num_nodes, bins.shape[1], _MAX_SPLIT_THRESHOLDS)
    flat_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _MAX_SPLIT_THRESHOLDS + bins
    ).ravel()
    grad_cumsum, hess_cumsum = (
        np.bincount(flat_indices, values.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    left_gain = grad_cumsum**2 / (hess_cumsum + _LEAF_PENALTY)
    right_gain = (grad_cumsum[..., -1:] - grad_cumsum) ** 2 / (
        hess_cumsum[..., -1:] - hess_cumsum + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1),
        _MAX_SPLIT_THRESHOLDS,
    )
