"""Naive reference implementations used to verify the optimized numerical methods."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def _dot(left: Sequence, right: Sequence):
    return sum(a * b for a, b in zip(left, right, strict=True))


def solve_exactly(
    matrix: Sequence[Sequence], rhs: Sequence
) -> tuple[list[Fraction], int]:
    """Solve a consistent system by Gauss-Jordan elimination; return a solution and the matrix rank."""
    rows = [
        [*map(Fraction, row), Fraction(value)]
        for row, value in zip(matrix, rhs, strict=True)
    ]
    pivot_columns = []
    for column in range(len(rows[0]) - 1):
        rank = len(pivot_columns)
        pivot_index = next(
            (index for index in range(rank, len(rows)) if rows[index][column]), None
        )
        if pivot_index is None:
            continue
        pivot_row = [value / rows[pivot_index][column] for value in rows[pivot_index]]
        rows[pivot_index] = rows[rank]
        rows = [
            [a - row[column] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in rows
        ]
        rows[rank] = pivot_row
        pivot_columns.append(column)
    solution = [Fraction(0)] * (len(rows[0]) - 1)
    for row, column in zip(rows, pivot_columns, strict=False):
        solution[column] = row[-1]
    return solution, len(pivot_columns)


def predict_lag_regression(
    months: Sequence, premiums: Sequence, train_end: int, horizon: int = 6
) -> list:
    """Predict from month 13 onward using a minimum-norm least-squares fit in exact arithmetic."""
    values = list(map(Fraction, premiums))

    def build_features(t: int) -> list:
        year, month = divmod(months[0].year * 12 + months[0].month - 1 + t, 12)
        return [
            month // 3 + 1,
            month + 1,
            year,
            t,
            *(values[t - lag] for lag in range(1, 13)),
        ]

    train_indices = range(12, train_end)
    columns = list(zip(*map(build_features, train_indices), strict=True))
    means = [Fraction(sum(column), len(train_indices)) for column in columns]
    centred = [
        [x - mean for x in column] for column, mean in zip(columns, means, strict=True)
    ]
    gram = [[_dot(a, b) for b in centred] for a in centred]
    # The minimum-norm solution lies in the column space of the Gram matrix.
    gram_squared = [[_dot(a, b) for b in gram] for a in gram]
    weights, _ = solve_exactly(
        gram_squared, [_dot(a, values[12:train_end]) for a in centred]
    )
    coefficients = [_dot(row, weights) for row in gram]
    intercept = sum(values[12:train_end]) / len(train_indices) - _dot(
        coefficients, means
    )
    predictions = []
    for t in range(12, len(premiums) + horizon):
        predictions.append(float(intercept + _dot(coefficients, build_features(t))))
        if t >= len(premiums):
            values.append(Fraction(predictions[-1]))
    return predictions


def dickey_fuller(premiums: Sequence) -> tuple[int, float] | None:
    """Return the AIC-selected lag order and ADF statistic, fitting regressions in exact arithmetic."""
    levels = [int(premium * 100) for premium in premiums]
    diffs = [b - a for a, b in pairwise(levels)]
    n = len(levels)
    if n < 24:
        return None

    def fit(lags: int, start: int) -> tuple[Fraction, float] | None:
        y = diffs[start:]
        columns = [levels[start:-1], [1] * len(y)]
        columns += [diffs[start - lag : -lag] for lag in range(1, lags + 1)]
        gram = [[_dot(a, b) for b in columns] for a in columns]
        moments = [_dot(a, y) for a in columns]
        beta, rank = solve_exactly(gram, moments)
        rss = _dot(y, y) - _dot(beta, moments)
        if rank < len(columns) or rss == 0:
            return None
        inverse_column, _ = solve_exactly(gram, [1] + [0] * (len(columns) - 1))
        return rss, beta[0] / math.sqrt(
            rss / (len(y) - len(columns)) * inverse_column[0]
        )

    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    candidates = [fit(lags, max_lag) for lags in range(max_lag + 1)]
    if None in candidates:
        return None
    aic_values = [
        (n - 1 - max_lag) * math.log(c[0]) + 2 * lags
        for lags, c in enumerate(candidates)
    ]
    lags = aic_values.index(min(aic_values))
    return lags, fit(lags, lags)[1]


def partial_autocorrelations(premiums: Sequence, max_lag: int = 24) -> list[float]:
    centred = np.array(premiums, float) - np.mean(np.array(premiums, float))
    num_lags = min(max_lag, len(centred) // 2 - 1)
    acf = np.correlate(centred, centred, "full")[len(centred) - 1 :] / (
        centred @ centred
    )
    lag_indices = (np.arange(order) for order in range(1, num_lags + 1))
    return [1.0] + [
        np.linalg.solve(acf[abs(i[:, None] - i)], acf[i + 1])[-1] for i in lag_indices
    ]


def apply_regular_and_seasonal_differencing(premiums: Sequence) -> np.ndarray:
    y = np.array(premiums, object)
    return (y[13:] - y[12:-1] - y[1:-12] + y[:-13]).astype(float)


def seasonal_residuals(w: np.ndarray, ar, seasonal_ar) -> np.ndarray:
    return w[13:] - ar * w[12:-1] - seasonal_ar * w[1:-12] + ar * seasonal_ar * w[:-13]


def seasonal_log_likelihood(
    w: np.ndarray, ar: float, seasonal_ar: float, variance: float
) -> float:
    """Return the Gaussian log-likelihood of ``w`` using the model's full covariance matrix."""
    seasonal_impulse = np.zeros(6000)
    seasonal_impulse[::12] = seasonal_ar ** np.arange(500)
    impulse = np.convolve(ar ** np.arange(6000), seasonal_impulse)[:6000]
    lags = np.arange(len(w))
    autocovariance = (
        np.array([impulse[lag:] @ impulse[: 6000 - lag] for lag in lags]) * variance
    )
    covariance = autocovariance[abs(lags[:, None] - lags)]
    log_det = np.linalg.slogdet(2 * np.pi * covariance).logabsdet
    return -(log_det + w @ np.linalg.solve(covariance, w)) / 2


def find_nearest_neighbours(
    query: Sequence[float], keys: Sequence, points: np.ndarray, k: int, norm: float = 2
) -> list[tuple]:
    """Return (key, distance) pairs for the k nearest neighbours, using brute-force search."""
    distances = np.linalg.norm(points - np.asarray(query), norm, axis=1)
    ranked = sorted(zip(distances.round(6), keys, distances, strict=True))
    return [(key, distance) for _, key, distance in ranked[:k]]


def shapley_values(value_fn, num_players: int) -> list[float]:
    """Compute exact Shapley values as weighted marginal contributions over all coalitions."""
    return [
        sum(
            (value_fn({*coalition, player}) - value_fn(set(coalition)))
            / num_players
            / math.comb(num_players - 1, size)
            for size in range(num_players)
            for coalition in combinations(set(range(num_players)) - {player}, size)
        )
        for player in range(num_players)
    ]


def group_nodes_by_tree(nodes: Sequence) -> list[list]:
    """Group the rows of a node table by tree, sorted by tree and node ID."""
    trees: dict[int, list] = {}
    for node in sorted(nodes, key=lambda node: (node.tree, node.node)):
        trees.setdefault(node.tree, []).append(node)
    return list(trees.values())


def expected_ensemble_output(
    trees: Sequence[Sequence], feature_values: Sequence[float], known_features
) -> float:
    """Sum the expected tree outputs, marginalizing over features not in ``known_features``."""

    def evaluate_subtree(nodes, node):
        if node.left < 0:
            return node.value
        children = [nodes[node.left], nodes[node.right]]
        if node.feature in known_features:
            children = [children[feature_values[node.feature] > node.threshold]]
        weighted_sum = sum(
            child.rows * evaluate_subtree(nodes, child) for child in children
        )
        return weighted_sum / sum(child.rows for child in children)

    return sum(evaluate_subtree(nodes, nodes[0]) for nodes in trees)


def fit_predict_regression_tree(
    x: np.ndarray, y: np.ndarray, max_depth: float, min_split: int, min_leaf: int
):
    """Fit a regression tree by exhaustive split search and return its in-sample predictions."""
    split_masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)
    ]
    split_masks = [
        mask for mask in split_masks if min_leaf <= mask.sum() <= len(y) - min_leaf
    ]
    fitted = np.full(len(y), y.mean())
    if split_masks and max_depth > 0 and len(y) >= min_split:
        left_mask = min(
            split_masks, key=lambda m: y[m].var() * m.sum() + y[~m].var() * (~m).sum()
        )
        for child_mask in left_mask, ~left_mask:
            fitted[child_mask] = fit_predict_regression_tree(
                x[child_mask], y[child_mask], max_depth - 1, min_split, min_leaf
            )
    return fitted
