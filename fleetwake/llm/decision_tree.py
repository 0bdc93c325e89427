"""A small decision tree classifier that compiles to a column expression.

Unlike an MLlib model, it can classify an array's elements in place, with no explode and regroup.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are plain boolean predictions."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_leaf: int = 2
) -> Tree:
    """Fit a tree greedily by Gini impurity, breaking ties in favour of the first column."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = {
        name: _find_best_split(features[name].to_numpy(), labels, min_leaf)
        for name in features
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if np.isinf(impurity):
        return majority
    is_left = features[feature].to_numpy() <= threshold
    left = fit_tree(features[is_left], labels[is_left], max_depth - 1, min_leaf)
    right = fit_tree(features[~is_left], labels[~is_left], max_depth - 1, min_leaf)
    return left if left == right else Split(feature, threshold, left, right)


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Build the tree's prediction column from an expression for each feature."""
    if not isinstance(tree, Split):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, predict(tree.at_most, features)).otherwise(
        predict(tree.above, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values)
    values = values[order]
    n_left = np.arange(1, len(values))
    n_pos_left = np.cumsum(labels[order])[:-1]
    n_right = len(values) - n_left
    n_pos_right = labels.sum() - n_pos_left
    impurity = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / n_right
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)] = (
        np.inf
    )
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())
