"""Gradient-boosted trees for binary classification, using only DataFrame operations.

Each tree level takes one aggregation, which sums the gradients by node, feature and value. The fitted model is a
SQL expression. See Chen and Guestrin, "XGBoost", KDD 2016, for the split gain formula.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakemart.sources.workspace import materialize

ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble, stored as SQL expressions over the feature columns that sum to the log odds of label 1."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        return F.expr(f"1D / (1D + exp(-({' + '.join(self.trees)})))")


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting estimator. Training stops early when a tree's gain per example falls below ``min_gain``."""

    n_trees: int = 20
    depth: int = 4
    learning_rate: float = 0.7
    penalty: float = 1.0
    min_gain: float = 2e-3

    def fit(self, examples: DataFrame, features: Sequence[str]) -> BoostedTrees:
        """Fit to a 0/1 ``label`` column. Features must be non-null and should have low cardinality."""
        bins = examples.groupBy(
            *(F.col(name).cast("double").alias(name) for name in features)
        )
        bins = materialize(
            bins.agg(F.count("*").alias("n"), F.sum("label").alias("n_ones")), "cells"
        )
        n_bins, n_rows, n_positive = (
            n or 0 for n in bins.agg(F.count("*"), F.sum("n"), F.sum("n_ones")).first()
        )
        bins = bins.coalesce(math.ceil(n_bins / ROWS_PER_TASK) or 1)
        trees = [f"{math.log((n_positive + 0.5) / (n_rows - n_positive + 1)):.6f}D"]
        while len(trees) <= self.n_trees and (
            tree := self._grow(bins, features, BoostedTrees(tuple(trees)), n_rows)
        ):
            trees.append(tree)
        return BoostedTrees(tuple(trees))

    def _grow(
        self, bins: DataFrame, features: Sequence[str], model: BoostedTrees, n_rows: int
    ) -> str | None:
        """Return the next tree as SQL, or None if it gains too little. Node ``n`` has children ``2n``, ``2n + 1``."""
        residuals = bins.withColumn("p", model.probability()).selectExpr(
            *features, "n_ones - n * p AS pull", "n * p * (1 - p) AS mass"
        )
        explode_expr = f"posexplode(array({', '.join(features)})) AS (feature, value)"
        splits, leaves, total_gain = {}, {}, 0.0
        for level in range(self.depth):
            assigned = residuals.selectExpr(
                f"{_tree_to_sql(splits, str)} AS node", "pull", "mass", explode_expr
            )
            sums = (
                assigned.where(f"node >= {1 << level}")
                .groupBy("node", "feature", "value")
                .sum("pull", "mass")
            )
            for node, histogram in groupby(
                sorted(sums.collect()), lambda row: row.node
            ):
                gain, feature, threshold, left_weight, right_weight = self._best_split(
                    list(histogram)
                )
                if gain > self.penalty:
                    splits[node] = f"{features[feature]} <= {threshold!r}D"
                    leaves[2 * node], leaves[2 * node + 1], total_gain = (
                        left_weight,
                        right_weight,
                        total_gain + gain,
                    )
            if max(splits, default=0) < 1 << level:
                break
        if not splits or total_gain < self.min_gain * n_rows:
            return None
        return _tree_to_sql(
            splits, lambda node: f"{self.learning_rate * leaves[node]:.6f}D"
        )

    def _best_split(
        self, histogram: list[Row]
    ) -> tuple[float, int, float, float, float]:
        """Return the best split's gain, feature, threshold, and left and right leaf weights. Ties go to the first."""
        best = (0.0, 0, 0.0, 0.0, 0.0)
        for feature, rows in groupby(histogram, lambda row: row.feature):
            _, _, values, grads, hessians = zip(*rows)
            grad, hess = sum(grads), sum(hessians)
            for low, high, left_grad, left_hess in zip(
                values, values[1:], accumulate(grads), accumulate(hessians)
            ):
                left = left_grad / (left_hess + self.penalty)
                right = (grad - left_grad) / (hess - left_hess + self.penalty)
                # Round so that Spark's floating-point summation order does not break ties between equal splits.
                gain = round(
                    left * left_grad
                    + right * (grad - left_grad)
                    - grad**2 / (hess + self.penalty),
                    4,
                )
                if gain > best[0]:
                    best = (gain, feature, (low + high) / 2, left, right)
        return best


def _tree_to_sql(splits: dict[int, str], leaf_fn, node: int = 1) -> str:
    if node not in splits:
        return leaf_fn(node)
    return f"IF({splits[node]}, {_tree_to_sql(splits, leaf_fn, 2 * node)}, {_tree_to_sql(splits, leaf_fn, 2 * node + 1)})"
