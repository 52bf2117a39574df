"""Gradient-boosted trees for binary classification, trained and applied using only DataFrame functions.

Features are binned, and examples with identical bins are aggregated into one row. Each tree level then takes one
aggregation: the gradients of the logistic loss by node, feature and bin (Chen and Guestrin 2016). Only these
histograms are collected to the driver, and their size does not depend on the number of examples.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from twinsift.workspace import store

# Bins have equal width on a log scale, from 2**-16 to 2**16. Out-of-range values are clipped to the outermost bins.
BINS_PER_DOUBLING, LAST_BIN = 16, 256
# Gradients are summed as integer multiples of this unit, so trees do not depend on summation order.
GRADIENT_UNIT = 2.0**-20


class Tree(NamedTuple):
    """A decision tree stored in arrays, with nodes numbered from 1 and the leaves last.

    Node ``n`` routes to ``2 * n + 1`` if its feature's bin exceeds the threshold ``cuts[n]``, else to ``2 * n``.
    """

    features: list[int]
    cuts: list[int]
    values: list[float]

    def literal(self) -> str:
        """Return the tree as a SQL struct literal."""
        field_values = [
            self.features,
            self.cuts,
            [f"{value}D" for value in self.values],
        ]
        arrays = [
            f"array({', '.join(map(str, items))}) AS `{name}`"
            for name, items in zip(self._fields, field_values)
        ]
        return f"struct({', '.join(arrays)})"


class _GradientStats(NamedTuple):
    gradient: int
    curvature: int


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: the maximum number of ``trees``, their maximum ``depth`` and the regularization settings."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    ridge: float = 1.0
    min_gain: float = 0.5

    def step(self, stats: _GradientStats) -> float:
        """Return the Newton step for the log-odds of a leaf."""
        return -stats.gradient / (stats.curvature + self.ridge / GRADIENT_UNIT)

    def gain(self, stats: _GradientStats) -> float:
        """Return the loss reduction from the Newton step."""
        return -self.step(stats) * stats.gradient * GRADIENT_UNIT / 2


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose positive-class log-odds are the ``bias`` plus one leaf value from each tree."""

    bias: float
    depth: int
    trees: tuple[Tree, ...] = ()

    def probability(self, features_sql: str) -> Column:
        """Return the positive-class probability, given a SQL expression for the feature array."""
        return expr(
            f"transform(array({_bin_features_sql(features_sql)}), bins -> {self.of_bins('bins')})[0]"
        )

    def of_bins(self, bins_sql: str) -> str:
        """Return a SQL expression for the positive-class probability of already binned features."""
        margin_sql = f"{self.bias}D"
        if self.trees:
            leaf_sql = f"tree.values[{_node_index_sql('tree', bins_sql, self.depth)} - {2**self.depth}]"
            trees_sql = ", ".join(map(Tree.literal, self.trees))
            margin_sql = f"aggregate(array({trees_sql}), {margin_sql}, (margin, tree) -> margin + {leaf_sql})"
        return f"1 / (1 + exp(-({margin_sql})))"


def fit_trees(
    examples: DataFrame, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Train a model to predict a boolean ``label`` from equal-length arrays of non-negative ``features``.

    Examples are not deduplicated, and a null feature is treated as 0. Rows with a null label or feature array are
    dropped. Training stops early when no split has enough gain, so for empty or single-class input the model
    predicts the smoothed positive rate. Ties between splits go to the first feature and the lowest threshold.
    """
    labelled = examples.filter("label IS NOT NULL AND features IS NOT NULL")
    aggregated = labelled.groupBy(
        expr(_bin_features_sql("features")).alias("bins")
    ).agg(F.count("*").alias("examples"), count_if("label").alias("yeses"))
    bin_counts = store(aggregated, "cells")
    n_examples, n_positives = [
        count or 0
        for count in bin_counts.agg(F.sum("examples"), F.sum("yeses")).first()
    ]
    model = BoostedTrees(
        math.log((n_positives + 1) / (n_examples - n_positives + 1)), params.depth
    )
    while len(model.trees) < params.trees and (
        tree := _grow(bin_counts, model, params)
    ):
        model = replace(model, trees=(*model.trees, tree))
    return model


def _bin_features_sql(features_sql: str) -> str:
    min_value = 2.0 ** (-LAST_BIN / BINS_PER_DOUBLING)
    scaled_sql = f"log2(greatest(x, {min_value}D)) * {BINS_PER_DOUBLING}"
    return (
        f"transform({features_sql}, x -> int(floor(least({scaled_sql}, {LAST_BIN}))))"
    )


def _node_index_sql(tree_sql: str, bins_sql: str, depth: int) -> str:
    """Return a SQL expression for the index of the node reached at ``depth``."""
    child_sql = (
        f"2 * node + int({bins_sql}[{tree_sql}.features[node]] > {tree_sql}.cuts[node])"
    )
    return f"aggregate(array_repeat(0, {depth}), 1, (node, step) -> {child_sql})"


def _grow(
    bin_counts: DataFrame, model: BoostedTrees, params: BoostingParams
) -> Tree | None:
    """Fit the next tree to the model's gradients, or return None if the root has no split. Unsplit nodes route left."""
    n_leaves = 2**params.depth
    tree = Tree([0] * n_leaves, [LAST_BIN] * n_leaves, [0.0] * n_leaves)
    node_stats = {}
    for level in range(params.depth):
        has_split = False
        for node, histograms in _build_histograms(
            bin_counts, model, tree, level
        ).items():
            best_split = max(
                _candidate_splits(histograms, params),
                key=lambda split: split[0],
                default=None,
            )
            if best_split and best_split[0] > params.min_gain:
                (
                    _,
                    tree.features[node],
                    tree.cuts[node],
                    node_stats[2 * node],
                    node_stats[2 * node + 1],
                ) = best_split
                has_split = True
        if not has_split:
            break
    # Deeper nodes sort later, so they overwrite the value of any ancestor with the same leftmost leaf.
    for node in sorted(node_stats):
        leftmost_leaf = node << params.depth + 1 - node.bit_length()
        tree.values[leftmost_leaf - n_leaves] = params.learning_rate * params.step(
            node_stats[node]
        )
    return tree if node_stats else None


def _build_histograms(
    bin_counts: DataFrame, model: BoostedTrees, tree: Tree, level: int
) -> dict[int, dict[int, list[tuple]]]:
    """Return the sorted non-empty bins with their gradient and Hessian sums, per node and feature at ``level``."""
    # Use a generator so the trees are traversed once per row rather than once per feature.
    traversal_sql = f"inline(array(struct({_node_index_sql(tree.literal(), 'bins', level)} AS node, {model.of_bins('bins')} AS p)))"
    by_feature = bin_counts.selectExpr("*", traversal_sql).selectExpr(
        "*", "posexplode(bins) AS (feature, bin)"
    )
    totals = by_feature.groupBy("node", "feature", "bin").agg(
        expr(f"sum(bigint((examples * p - yeses) / {GRADIENT_UNIT}D))"),
        expr(f"sum(bigint(examples * p * (1 - p) / {GRADIENT_UNIT}D))"),
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, *entry in sorted(totals.collect()):
        histograms[node][feature].append(entry)
    return histograms


def _candidate_splits(
    histograms: dict[int, list[tuple]], params: BoostingParams
) -> Iterator[tuple[float, int, int, _GradientStats, _GradientStats]]:
    """Yield (gain, feature, threshold, left stats, right stats) for every split of a node.

    Thresholds lie midway between non-empty bins.
    """
    for feature, entries in histograms.items():
        bins, gradients, hessians = zip(*entries)
        parent = _GradientStats(sum(gradients), sum(hessians))
        left = _GradientStats(0, 0)
        for (current_bin, gradient, hessian), next_bin in zip(entries, bins[1:]):
            left = _GradientStats(left.gradient + gradient, left.curvature + hessian)
            right = _GradientStats(
                parent.gradient - left.gradient, parent.curvature - left.curvature
            )
            gain = params.gain(left) + params.gain(right) - params.gain(parent)
            yield gain, feature, (current_bin + next_bin) // 2, left, right
