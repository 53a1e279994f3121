"""Kernel SVM classifiers for many small groups, each tuned and trained independently.

For one model over a large table, see :mod:`coverlens.operators.support_vectors`.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from coverlens.operators.support_vectors import KERNELS, POLY_DEGREE
from coverlens.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

# The solver converges when every margin changes by less than the tolerance between two checks.
# If it does not converge, the job fails rather than using unconverged weights.
_TOLERANCE = 0.01
_STEPS_PER_CHECK = 15
_MOST_CHECKS = 100_000
_OVER_RELAXATION = 1.7


@dataclass(frozen=True)
class KernelParams:
    """SVM hyperparameters: ``kernel`` ('linear', 'poly' or 'rbf'), ``cost`` (C) and ``gamma``."""

    kernel: str
    cost: float
    gamma: float

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.kernel!r}; choose one of {KERNELS}."
            )


def classify_in_groups(
    df: DataFrame,
    grid: Sequence[KernelParams],
    *,
    group: Sequence[str],
    features: Sequence[str],
    label: str,
    order: str,
    folds: int = 3,
) -> DataFrame:
    """Return the rows whose ``split`` is 'test', with ``predicted`` and the hyperparameters used.

    Each group standardises the features using its training rows and selects the first ``grid``
    entry with the best cross-validated accuracy on them. A group is processed in one task, so its
    size must be bounded. The ``order`` column must be unique within each group.
    """
    settings = [astuple(params) for params in grid]
    feature_columns = list(features)

    def classify_group(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf.split == "train"].sort_values([label, order])
        test = pdf[pdf.split == "test"]
        x = pd.concat([train, test])[feature_columns].to_numpy(float)
        x_train = x[: len(train)]
        x = (x - x_train.mean(axis=0)) / np.where(
            np.ptp(x_train, axis=0), x_train.std(axis=0), 1
        )
        classes, y = np.unique(train[label], return_inverse=True)

        # The extra fold at index ``folds`` holds out no rows and serves as the final fit.
        fold_ids = np.arange(len(y)) % folds
        predictions = _predict_one_vs_one(
            x, y, fold_ids != np.arange(folds + 1)[:, None], settings
        )
        best_index = (
            (predictions[:, np.arange(len(y)), fold_ids] == y).sum(axis=1).argmax()
        )
        kernel, cost, gamma = settings[best_index]
        predicted = classes[predictions[best_index, len(y) :, folds]]
        return test.assign(predicted=predicted, kernel=kernel, cost=cost, gamma=gamma)

    params_schema = StructType.fromDDL("kernel string, cost double, gamma double")
    schema = StructType(
        [
            *df.schema,
            StructField("predicted", df.schema[label].dataType),
            *params_schema,
        ]
    )
    # Groups are small but CPU-intensive, so AQE must not coalesce their partitions by size.
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *group)
    return repartitioned_df.groupBy(*group).applyInPandas(classify_group, schema)


def _predict_one_vs_one(
    x: np.ndarray, y: np.ndarray, train_masks: np.ndarray, settings: Sequence[tuple]
) -> np.ndarray:
    """Return predicted classes, indexed by hyperparameter setting, row and training mask.

    ``y`` labels the first rows of ``x``. One binary SVM is trained per pair of classes, and the
    class with the most votes is predicted.
    """
    class_vectors = np.eye(y.max() + 1)
    class_pairs = np.array(
        [positive - negative for positive, negative in combinations(class_vectors, 2)]
    )
    class_pairs = class_pairs.reshape(-1, len(class_vectors))
    signed_labels = (train_masks.T[:, :, None] * class_pairs.T[y][:, None, :]).reshape(
        len(y), -1
    )
    predictions = []
    for kernel, cost, gamma in settings:
        # A constant added to the kernel takes the place of an intercept.
        kernel_matrix = _kernel(x, x[: len(y)], kernel, gamma) + 1
        margins = kernel_matrix @ _solve_dual(
            kernel_matrix[: len(y)], signed_labels, cost
        )
        votes = (
            np.sign(margins).reshape(len(x), len(train_masks), len(class_pairs))
            @ class_pairs
        )
        predictions.append(votes.argmax(axis=2))
    return np.array(predictions)


def _kernel(a: np.ndarray, b: np.ndarray, kernel: str, gamma: float) -> np.ndarray:
    if kernel == "rbf":
        return np.exp(
            -gamma * ((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1))
        )
    return a @ b.T if kernel == "linear" else (gamma * a @ b.T) ** POLY_DEGREE


def _solve_dual(gram: np.ndarray, signed_labels: np.ndarray, cost: float) -> np.ndarray:
    """Solve the SVM dual problem for each column of ``signed_labels``, where 0 excludes a row.

    Uses ADMM (Boyd et al., 2011), which lets all columns share one matrix inverse.
    """
    lower_bound = np.minimum(signed_labels, 0)
    upper_bound = np.maximum(signed_labels, 0)
    rho = 2 * np.sqrt(cost * gram.diagonal().mean())
    regularized_inverse = np.linalg.inv(cost * gram / rho + np.eye(len(gram)))
    scaled_labels = signed_labels / rho
    projected = scaled_dual = margins = np.zeros_like(signed_labels)
    for _ in range(_MOST_CHECKS):
        for _ in range(_STEPS_PER_CHECK):
            unconstrained = regularized_inverse @ (
                scaled_labels + projected - scaled_dual
            )
            candidate = (
                projected + _OVER_RELAXATION * (unconstrained - projected) + scaled_dual
            )
            projected = np.minimum(np.maximum(candidate, lower_bound), upper_bound)
            scaled_dual = candidate - projected
        previous_margins = margins
        margins = cost * gram @ unconstrained
        if np.abs(margins - previous_margins).max(initial=0) < _TOLERANCE:
            return cost * unconstrained
    raise ArithmeticError(
        f"The solver did not converge at cost {cost}; try a lower one."
    )
