"""A NumPy random forest for bounded training samples. Follows MLlib's algorithm, vectorised across all trees."""

from math import isqrt

import numpy as np

# Bin edges for each predictor, plus four node-indexed arrays for each tree level: win rate, whether the node is
# split, the split predictor, and the threshold (the last bin routed to the left child).
Trees = tuple[list[np.ndarray], list[tuple[np.ndarray, ...]]]


def fit_trees(
    train: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    max_depth: int,
    min_leaf_rows: int,
    bins: int,
    seed: int
) -> Trees:
    """Fit each tree on a bootstrap sample of the training rows."""
    rng = np.random.default_rng(seed)
    edges = [_compute_bin_edges(values, bins) for values in train.T]
    train = _to_bins(train, edges)
    bootstrap_counts = rng.multinomial(
        len(train), np.full(len(train), 1 / len(train)), size=trees
    )
    node, row = np.nonzero(bootstrap_counts)
    weight = bootstrap_counts[node, row].astype(float)
    levels = []
    while len(node):
        win_weight = weight * labels[row]
        is_split, predictor, threshold = _find_best_splits(
            train, node, row, weight, win_weight, min_leaf_rows, bins, rng
        )
        is_split &= len(levels) < max_depth
        levels.append(
            (
                np.bincount(node, win_weight) / np.bincount(node, weight),
                is_split,
                predictor,
                threshold,
            )
        )
        is_active = is_split[node]
        node = node[is_active]
        row = row[is_active]
        weight = weight[is_active]
        node = _route_to_children(levels[-1], node, train, row)
    return edges, levels


def predict_win_probabilities(trees: Trees, test: np.ndarray) -> np.ndarray:
    """Return each row's win probability: the win rate of its leaf, averaged over all trees."""
    edges, levels = trees
    test, totals, num_trees = (
        _to_bins(test, edges),
        np.zeros(len(test)),
        len(levels[0][0]),
    )
    node, row = (grid.ravel() for grid in np.indices((num_trees, len(test))))
    for level in levels:
        win_rate, is_split = level[:2]
        at_leaf = ~is_split[node]
        totals += np.bincount(row[at_leaf], win_rate[node[at_leaf]], len(test))
        node, row = node[~at_leaf], row[~at_leaf]
        node = _route_to_children(level, node, test, row)
    return totals / num_trees


def _route_to_children(
    level: tuple[np.ndarray, ...], node: np.ndarray, binned: np.ndarray, row: np.ndarray
) -> np.ndarray:
    _, is_split, predictor, threshold = level
    return 2 * (np.cumsum(is_split) - 1)[node] + (
        binned[row, predictor[node]] > threshold[node]
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values if there are at most `bins` values, otherwise quantiles."""
    distinct = np.unique(values)
    low_cardinality = len(distinct) <= bins
    return (
        distinct[:-1] / 2 + distinct[1:] / 2
        if low_cardinality
        else np.quantile(values, np.arange(1, bins) / bins)
    )


def _to_bins(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack(list(map(np.searchsorted, edges, rows.T)))


def _find_best_splits(
    train: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    win_weight: np.ndarray,
    min_leaf_rows: int,
    bins: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split flag, predictor and threshold bin, by Gini gain over a random subset of predictors."""
    num_nodes = node.max() + 1
    num_predictors = train.shape[1]
    best_gain = np.zeros(num_nodes)
    best_predictor = np.zeros(num_nodes, int)
    best_threshold = np.zeros(num_nodes, int)
    for predictor in rng.random((num_predictors, num_nodes)).argsort(axis=0)[
        : isqrt(num_predictors)
    ]:
        hist_index = node * bins + train[row, predictor[node]]
        left, left_wins = (
            np.bincount(hist_index, w, num_nodes * bins)
            .reshape(num_nodes, bins)
            .cumsum(axis=1)
            for w in (weight, win_weight)
        )
        total = left[:, -1:]
        total_wins = left_wins[:, -1:]
        is_valid = np.minimum(left, total - left) >= min_leaf_rows
        # Decrease in Gini impurity, up to a constant factor per node.
        gains = (
            is_valid
            * (left_wins * total - total_wins * left) ** 2
            / np.maximum(left * (total - left), 1)
        )
        gain = gains.max(axis=1)
        threshold = gains.argmax(axis=1)
        better = gain > best_gain
        best_gain[better], best_predictor[better], best_threshold[better] = (
            gain[better],
            predictor[better],
            threshold[better],
        )
    return best_gain > 0, best_predictor, best_threshold
