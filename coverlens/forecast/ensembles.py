"""Random forest and gradient boosting models for pooled series, defined by hyperparameters."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched
from math import ceil
from typing import Self

import numpy as np

from coverlens.operators.regression_trees import (
    TreeLimits,
    Trees,
    grow_trees,
    sum_predictions,
)
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

TREES_PER_SUBFOREST = 50

# Subforest seeds are spaced widely so that forests with nearby seeds share no subforest seed.
_SEED_STEP = 1_000_003

# Trees are trained in batches of about this many sampled rows, sized for the CPU cache.
_ROWS_PER_BATCH = 12_000


@dataclass(frozen=True)
class ForestSetting:
    """A random forest that trains each tree on a bootstrap sample the size of the training set.

    A ``max_depth`` of None means unlimited depth.
    """

    trees: int = 100
    max_depth: int | None = 5
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf_rows, self.min_split_rows - 1) < 1:
            raise ValueError(
                "A forest needs a tree, a row per leaf and two rows per split."
            )

    @property
    def limits(self) -> TreeLimits:
        """The stopping criteria for tree growth."""
        return TreeLimits(
            self.max_depth or np.inf, self.min_split_rows, self.min_leaf_rows
        )

    def parts(self) -> list[Self]:
        """Split into subforests that train in separate tasks and that smaller forests can reuse."""
        sizes = enumerate(map(len, batched(range(self.trees), TREES_PER_SUBFOREST)))
        return [
            replace(self, trees=size, seed=self.seed + i * _SEED_STEP)
            for i, size in sizes
        ]

    def uncut(self) -> Self:
        """Return the unpruned forest, which can be pruned to any depth or minimum split size."""
        return replace(self, max_depth=None, min_split_rows=2)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Iterator[Trees]:
        """Train and yield the trees in batches."""
        for subforest in self.parts():
            rng = np.random.default_rng(subforest.seed)
            for batch in batched(
                range(subforest.trees), ceil(_ROWS_PER_BATCH / len(y))
            ):
                sample_indices = rng.integers(len(y), size=(len(batch), len(y)))
                yield grow_trees(
                    x,
                    y,
                    sample_indices,
                    1 + rng.random((len(batch), x.shape[1])),
                    self.limits,
                )

    def predict(self, fitted_trees: Iterable[Trees], x: np.ndarray) -> np.ndarray:
        """Return the given trees' contribution to the prediction, pruned to this forest's limits."""
        return (
            sum(sum_predictions(trees, x, self.limits) for trees in fitted_trees)
            / self.trees
        )


@dataclass(frozen=True)
class BoostedSetting:
    """Gradient-boosted trees with squared loss, each trained on a random ``row_share`` of the rows.

    The initial prediction is 0, which is the mean of a standardized series.
    """

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    seed: int = 1

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 < self.row_share <= 1:
            raise ValueError(
                "Boosting needs a tree, and a share of the rows above 0 and up to 1."
            )

    def parts(self) -> list[Self]:
        """Return a single part, since boosted trees must be trained sequentially."""
        return [self]

    def uncut(self) -> Self:
        """Return this model, since it cannot be derived by pruning another."""
        return self

    def fit(self, x: np.ndarray, y: np.ndarray) -> Iterator[Trees]:
        """Fit each tree to the residuals of the preceding trees."""
        rng = np.random.default_rng(self.seed)
        residuals = y
        for _ in range(self.trees):
            sample_indices = rng.choice(
                len(y), (1, ceil(self.row_share * len(y))), replace=False
            )
            tree = grow_trees(
                x,
                residuals,
                sample_indices,
                1 + rng.random((1, x.shape[1])),
                TreeLimits(self.max_depth),
            )
            residuals = residuals - self.predict([tree], x)
            yield tree

    def predict(self, fitted_trees: Iterable[Trees], x: np.ndarray) -> np.ndarray:
        """Return the given trees' contribution to the prediction."""
        return self.learning_rate * sum(
            sum_predictions(tree, x) for tree in fitted_trees
        )
