"""Gradient-boosted trees for binary classification, using only DataFrame operations.

Features are binned by quantile. One aggregation per tree level then sums the gradients and
Hessians of the logistic loss by node, feature and bin, and the best splits are chosen from these
small histograms (Chen and Guestrin, "XGBoost", 2016). A trained model is a sum of CASE expressions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from driftboard.sources.scratch import materialise


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    ``l2`` regularises leaf values, and ``min_gain`` is the loss reduction that a split must exceed.
    ``tasks`` is the number of partitions for the binned examples; a single partition is fastest up
    to a few hundred thousand rows.
    """

    n_trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    quantiles: int = 32
    l2: float = 1.0
    min_gain: float = 0.5
    tasks: int = 1


@dataclass
class Tree:
    """A decision tree rooted at node 1. Rows go from ``n`` to ``2n`` if feature <= threshold."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_to_sql: Callable[[int], str], node: int = 1) -> str:
        """Compile the tree to a SQL expression, rendering each leaf with ``leaf_to_sql``."""
        if node not in self.splits:
            return leaf_to_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_to_sql, 2 * node)
        right = self.sql(leaf_to_sql, 2 * node + 1)
        return f"CASE WHEN `{feature}` <= {threshold!r}D THEN {left} ELSE {right} END"


@dataclass(frozen=True)
class BoostedTreesModel:
    """A trained model consisting of the initial log-odds and an additive ensemble of trees."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability. The input must contain the feature columns."""
        terms = (
            tree.sql(lambda leaf: f"{tree.values[leaf]!r}D") for tree in self.trees
        )
        return F.expr(f"1 / (1 + exp(-({' + '.join([f'{self.bias!r}D', *terms])})))")


def train_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTreesModel:
    """Train on a bounded sample with numeric features and a boolean ``label``, all non-null.

    Training stops early when no split exceeds ``min_gain``. With no training examples, the model
    always predicts 0.5.
    """
    binned = _quantise_features(train_df, features, settings.quantiles).groupBy(
        *features
    )
    binned = binned.agg(
        F.count("*").alias("n"), F.count_if("label").alias("n_positive")
    )
    binned = materialise(binned.repartition(settings.tasks), "cells").coalesce(
        settings.tasks
    )
    n, n_positive = (
        total or 0 for total in binned.agg(F.sum("n"), F.sum("n_positive")).first()
    )
    model = BoostedTreesModel(math.log((n_positive + 1) / (n - n_positive + 1)))
    for _ in range(settings.n_trees):
        tree = _grow_tree(
            binned.withColumn("p", model.probability()), features, settings
        )
        if not tree.splits:
            break
        model = BoostedTreesModel(model.bias, (*model.trees, tree))
    return model


def _quantise_features(
    df: DataFrame, features: Sequence[str], n_quantiles: int
) -> DataFrame:
    """Bin each feature by rounding it up to the nearest quantile edge."""
    quantile_levels = [i / n_quantiles for i in range(1, n_quantiles + 1)]
    edges = df.agg(
        *(F.percentile(name, quantile_levels).alias(name) for name in features)
    ).first()

    def build_bin_expr(name: str) -> str:
        unique_edges = sorted(set(edges[name] or [0.0]))
        when_clauses = " ".join(
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D" for edge in unique_edges
        )
        return f"CASE {when_clauses} END AS `{name}`"

    return df.selectExpr("label", *map(build_bin_expr, features))


def _grow_tree(
    binned: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> Tree:
    tree = Tree()
    for level in range(settings.depth):
        histograms = (
            binned.selectExpr(
                f"{tree.sql(str)} AS node",
                "n * p - n_positive AS gradient",
                "n * p * (1 - p) AS hessian",
                f"posexplode(array(`{'`, `'.join(features)}`)) AS (feature, edge)",
            )
            .groupBy("node", "feature", "edge")
            .agg(F.sum("gradient").alias("gradient"), F.sum("hessian").alias("hessian"))
            .collect()
        )
        level_bins = sorted(row for row in histograms if row.node >= 1 << level)
        if not level_bins:
            break
        for node, bins in groupby(level_bins, attrgetter("node")):
            _split_node(tree, node, list(bins), features, settings)
    return tree


def _split_node(
    tree: Tree,
    node: int,
    bins: list[Row],
    features: Sequence[str],
    settings: BoostingSettings,
) -> None:
    """Apply the highest-gain split to a node, if its gain exceeds ``min_gain``."""

    def loss_reduction(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + settings.l2) / 2

    def leaf_value(gradient: float, hessian: float) -> float:
        return round(-settings.learning_rate * gradient / (hessian + settings.l2), 6)

    best_gain = settings.min_gain
    for feature_index, rows in groupby(bins, attrgetter("feature")):
        rows = list(rows)
        parent = sum(row.gradient for row in rows), sum(row.hessian for row in rows)
        left = 0.0, 0.0
        for row in rows[:-1]:
            left = left[0] + row.gradient, left[1] + row.hessian
            right = parent[0] - left[0], parent[1] - left[1]
            # Round so that floating-point summation order doesn't break ties between equal splits.
            gain = round(
                loss_reduction(*left)
                + loss_reduction(*right)
                - loss_reduction(*parent),
                6,
            )
            if gain > best_gain:
                best_gain, tree.splits[node] = gain, (features[feature_index], row.edge)
                tree.values[2 * node], tree.values[2 * node + 1] = leaf_value(
                    *left
                ), leaf_value(*right)
