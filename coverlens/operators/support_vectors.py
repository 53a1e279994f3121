"""Kernel support-vector classifiers, fitted with MLlib's distributed linear solver.

An exact kernel SVM needs the full pairwise kernel matrix. Instead, each row goes through an
explicit feature map whose dot product gives the kernel, so the cost is linear in the row count.

Rows may also have sparse one-hot features from a vocabulary. The random parameters of each one are
generated on demand from a per-index seed, so the cost does not grow with the vocabulary size.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import factorial, prod

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlens.functions.sql import double_array
from coverlens.operators.arrays import as_arrays, as_matrix
from coverlens.session import register_module_by_value
from coverlens.settings import SEED

register_module_by_value(__name__)

KERNELS = ("linear", "poly", "rbf")
POLY_DEGREE = 3
SKETCH_SIZE = 2048

_SKETCH_BATCH_SIZE = 512


@dataclass(frozen=True)
class SupportVector:
    """Hyperparameters of a support-vector classifier.

    The 'poly' kernel is exactly ``(gamma x.y)^3``. The 'rbf' kernel, ``exp(-gamma |x - y|^2)``,
    is approximated by ``waves`` random Fourier features (Rahimi and Recht, 2007). The solver runs
    to convergence; ``max_iterations`` only guards against non-convergence. With a vocabulary
    there are too many monomials, so 'poly' uses a tensor sketch (Pham and Pagh, 2013).
    """

    kernel: str = "linear"
    cost: float = 1.0
    gamma: float = 0.1
    waves: int = 100
    max_iterations: int = 2_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.kernel!r}; choose one of {KERNELS}."
            )

    def mapped(self, columns: Sequence[str], one_hot_col: str | None = None) -> Column:
        """Apply the kernel's feature map to ``columns`` and return an array column.

        For 'poly' and 'rbf', ``one_hot_col`` may name an array column with the active indices of
        additional one-hot features.
        """
        values = F.expr(double_array(columns)).cast("array<double>")
        if self.kernel == "linear":
            return values
        kernel = self.kernel
        gamma = self.gamma
        num_components = self.waves
        seed = self.seed

        @F.arrow_udf("array<double>")
        def map_features(rows: pa.Array, active_indices: pa.Array) -> pa.Array:
            x = as_matrix(rows)
            if kernel == "rbf":
                return as_arrays(
                    _random_fourier_features(
                        x, active_indices, gamma, num_components, seed
                    )
                )
            return as_arrays(
                _tensor_sketch(x, active_indices, gamma, seed)
                if one_hot_col
                else _polynomial_features(x, gamma)
            )

        return map_features(
            values, F.col(one_hot_col) if one_hot_col else F.array().cast("array<int>")
        )

    def features(
        self, columns: Sequence[str], one_hot_col: str | None = None
    ) -> Column:
        """Return the output of :meth:`mapped` as an MLlib ``features`` vector."""
        return array_to_vector(self.mapped(columns, one_hot_col)).alias("features")

    def estimator(self, num_rows: int) -> LinearSVC:
        """Build the solver. MLlib averages the loss, so ``cost`` is scaled by the training size."""
        return LinearSVC(
            regParam=1 / (self.cost * num_rows),
            standardization=False,
            maxIter=self.max_iterations,
        )


def _polynomial_features(x: np.ndarray, gamma: float) -> np.ndarray:
    terms = list(combinations_with_replacement(range(x.shape[1]), POLY_DEGREE))
    coefficients = [
        factorial(POLY_DEGREE) / prod(map(factorial, Counter(t).values()))
        for t in terms
    ]
    monomials = prod(x[:, factors] for factors in np.transpose(terms))
    return monomials * np.sqrt(np.multiply(coefficients, gamma**POLY_DEGREE))


def _draw_per_position(
    active_indices: pa.ListArray,
    seed: int,
    size: int,
    sampler: Callable[..., np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """For each active index, return its row and ``size`` random values seeded by that index."""
    unique_indices, inverse = np.unique_inverse(active_indices.flatten().to_numpy())
    samples = [
        sampler(np.random.default_rng([seed, 1 + int(i)]), size) for i in unique_indices
    ]
    return (
        active_indices.value_parent_indices().to_numpy(),
        np.reshape(samples, (-1, size))[inverse],
    )


def _random_fourier_features(
    x: np.ndarray,
    active_indices: pa.ListArray,
    gamma: float,
    num_components: int,
    seed: int,
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    stddev = np.sqrt(2 * gamma)
    angles = x @ rng.normal(scale=stddev, size=(x.shape[1], num_components))
    row_indices, frequencies = _draw_per_position(
        active_indices, seed, num_components, Generator.standard_normal
    )
    np.add.at(angles, row_indices, stddev * frequencies)
    return np.sqrt(2 / num_components) * np.cos(
        angles + rng.uniform(0, 2 * np.pi, num_components)
    )


def _tensor_sketch(
    x: np.ndarray, active_indices: pa.ListArray, gamma: float, seed: int
) -> np.ndarray:
    """Convolve each row's count sketches, which give every feature a random bucket and sign."""
    dense_hashes = np.random.default_rng(seed).random((x.shape[1], POLY_DEGREE))
    sketches = np.empty((len(x), SKETCH_SIZE))
    for start in range(0, len(x), _SKETCH_BATCH_SIZE):
        batch = slice(start, start + _SKETCH_BATCH_SIZE)
        rows, cols = x[batch].nonzero()
        one_hot_rows, one_hot_hashes = _draw_per_position(
            active_indices[batch], seed, POLY_DEGREE, Generator.random
        )
        hashes = 2 * SKETCH_SIZE * np.vstack([dense_hashes[cols], one_hot_hashes]).T
        buckets, is_negative = np.divmod(hashes.astype(int), 2)
        values = np.append(x[batch][rows, cols], np.ones(len(one_hot_rows))) * (
            1 - 2 * is_negative
        )
        count_sketches = np.zeros((POLY_DEGREE, len(x[batch]), SKETCH_SIZE))
        np.add.at(
            count_sketches,
            (np.arange(POLY_DEGREE)[:, None], np.append(rows, one_hot_rows), buckets),
            values,
        )
        sketches[batch] = np.fft.irfft(
            np.fft.rfft(np.sqrt(gamma) * count_sketches).prod(axis=0)
        )
    return sketches
