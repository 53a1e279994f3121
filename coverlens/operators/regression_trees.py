"""Exact regression trees for data that fits in a single task.

MLlib fits one model per call, caps depth at 30 and has no minimum split size. Jobs that need
thousands of small models, one per group, use this module to train them inside tasks instead.
"""

from collections.abc import Buffer
from typing import NamedTuple, Self

import numpy as np

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# Labels are quantized to integers up to this magnitude, so that sums and ties are exact.
_LABEL_QUANTIZATION_STEPS = 2**30

# Node array dtypes in serialization order. The widest come first to keep every array aligned.
_STORAGE_DTYPES = {
    "value": "<f8",
    "threshold": "<f8",
    "gain": "<f4",
    "rows": "<i4",
    "left": "<i4",
    "right": "<i4",
    "feature": "<i2",
}


class TreeLimits(NamedTuple):
    """Stopping criteria for tree growth. A row counts once for each time it was sampled."""

    max_depth: float = np.inf
    min_split_rows: int = 2
    min_leaf_rows: int = 1


class Trees(NamedTuple):
    """Node arrays for ``count`` trees, with the roots first. Leaves have child indices of -1."""

    count: int
    value: np.ndarray
    rows: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def packed(self) -> bytes:
        """Serialize the nodes for storage in a binary column."""
        return b"".join(
            getattr(self, name).astype(dtype) for name, dtype in _STORAGE_DTYPES.items()
        )

    @classmethod
    def unpacked(cls, n_trees: int, buffer: Buffer) -> Self:
        """Deserialize ``n_trees`` trees from :meth:`packed` output without copying the buffer."""
        n_nodes = (
            memoryview(buffer).nbytes
            // np.dtype(list(_STORAGE_DTYPES.items())).itemsize
        )
        (arrays,) = np.frombuffer(
            buffer, [(*spec, (n_nodes,)) for spec in _STORAGE_DTYPES.items()]
        )
        return cls(n_trees, **{name: arrays[name] for name in _STORAGE_DTYPES})


def grow_trees(
    x: np.ndarray,
    y: np.ndarray,
    samples: np.ndarray,
    priorities: np.ndarray,
    limits: TreeLimits,
) -> Trees:
    """Fit one tree per row of ``samples`` (its training row indices), all trees level by level.

    Each split maximizes the reduction in squared error. ``priorities`` holds a positive value per
    tree and feature; ties between features go to the highest priority.
    """
    (n_trees, n_rows), n_features = samples.shape, x.shape[1]
    scale = np.abs(y).max() / _LABEL_QUANTIZATION_STEPS or 1.0
    labels = np.rint(y / scale)[samples.ravel()]
    columns = x.T[:, samples.ravel()].copy()
    # For each feature, sample indices are grouped by node and sorted by feature value within it.
    order = (
        columns.reshape(n_features, n_trees, n_rows).argsort(axis=2)
        + n_rows * np.arange(n_trees)[:, None]
    )
    order = order.reshape(n_features, -1)
    sizes = np.full(n_trees, n_rows)
    levels = []
    next_node = 0
    while len(sizes):
        node_labels = labels[order[0]]
        starts = sizes.cumsum() - sizes
        label_sums = np.add.reduceat(node_labels, starts)
        active = np.minimum.reduceat(node_labels, starts) < np.maximum.reduceat(
            node_labels, starts
        )
        active &= (sizes >= limits.min_split_rows) & (len(levels) < limits.max_depth)
        order = order.compress(active.repeat(sizes), axis=1)
        feature, n_left = np.zeros((2, len(sizes)), int)
        threshold, gain = np.zeros((2, len(sizes)))
        if active.any():
            stats = sizes[active], label_sums[active]
            splits = _find_best_splits(
                columns, labels, order, *stats, priorities, limits.min_leaf_rows
            )
            feature[active], threshold[active], gain[active], n_left[active], order = (
                splits
            )
        is_split = n_left > 0
        next_node = next_node + len(sizes)
        left = np.where(is_split, next_node + is_split.cumsum() - 1, -1)
        right = np.where(is_split, left + is_split.sum(), -1)
        means = scale * label_sums / sizes
        levels.append((means, sizes, feature, threshold, scale**2 * gain, left, right))
        sizes = np.append(n_left[is_split], (sizes - n_left)[is_split])
    return Trees(n_trees, *map(np.concatenate, zip(*levels, strict=True)))


def _find_best_splits(
    columns: np.ndarray,
    labels: np.ndarray,
    order: np.ndarray,
    sizes: np.ndarray,
    label_sums: np.ndarray,
    priorities: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, ...]:
    """Return each node's feature, threshold, gain and left size, plus the children's ``order``."""
    starts = sizes.cumsum() - sizes
    node = np.arange(len(sizes)).repeat(sizes)
    values = np.stack(
        [column.take(rows) for column, rows in zip(columns, order, strict=True)]
    )
    n_left = np.arange(1, len(node) + 1) - starts[node]
    n_right = sizes[node] - n_left

    scores = labels.take(order)
    scores[:, starts[1:]] -= label_sums[:-1]
    scores.cumsum(axis=1, out=scores)
    scores -= n_left * (label_sums / sizes)[node]
    np.abs(scores, out=scores)
    # Add 1 to distinguish a zero-gain split from an invalid split between equal values.
    scores += 1
    scores[:, :-1] *= values[:, :-1] < values[:, 1:]
    max_score = scores.max(axis=0)
    is_valid = (max_score > 0) & (np.minimum(n_left, n_right) >= min_leaf_rows)
    gains = np.where(
        is_valid, (max_score - 1) ** 2 * sizes[node] / (n_left * n_right).clip(1), -1
    )

    gain = np.maximum.reduceat(gains, starts)
    best_positions = np.flatnonzero(gains == gain[node])
    split_idx = best_positions[best_positions.searchsorted(starts)]
    tree = order[0, split_idx] // (len(labels) // len(priorities))
    feature = (
        (scores[:, split_idx] == max_score[split_idx]) * priorities[tree].T
    ).argmax(axis=0)
    low = values[feature, split_idx]
    high = values[feature, split_idx + 1]
    threshold = np.minimum((low + high) / 2, np.nextafter(high, low))

    side = np.zeros(len(labels), np.int8)
    positions = np.arange(len(node))
    side[order[feature[node], positions]] = (gain >= 0)[node] * (
        1 + (positions > split_idx[node])
    )
    sides = side.take(order).ravel()
    child_orders = [
        order.ravel().compress(sides == s).reshape(len(order), -1) for s in (1, 2)
    ]
    return (
        feature,
        threshold,
        gain.clip(0),
        (gain >= 0) * n_left[split_idx],
        np.hstack(child_orders),
    )


def sum_predictions(
    trees: Trees, x: np.ndarray, limits: TreeLimits = TreeLimits()
) -> np.ndarray:
    """Sum the trees' predictions per row, truncating at the depth and split size in ``limits``."""
    node_ids = np.arange(trees.count).repeat(len(x))
    depth = 0
    is_split = (trees.left >= 0) & (trees.rows >= limits.min_split_rows)
    # Fully grown trees are far deeper than their average leaf, so advance only active traversals.
    active = np.flatnonzero(is_split[node_ids])
    while depth < limits.max_depth and len(active):
        node = node_ids[active]
        goes_left = x[active % len(x), trees.feature[node]] <= trees.threshold[node]
        node_ids[active] = node = np.where(
            goes_left, trees.left[node], trees.right[node]
        )
        active, depth = active[is_split[node]], depth + 1
    return trees.value[node_ids].reshape(trees.count, len(x)).sum(axis=0)
