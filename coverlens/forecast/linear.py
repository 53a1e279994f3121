"""Per-series least-squares models: a linear trend and a regression on all features."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.forecast.recursion import build_forecast_table
from coverlens.forecast.series import (
    ForecastSetup,
    collect_in_month_order,
    build_model_rows,
    time_index,
)
from coverlens.functions.sql import double_array, exprs, literal, over
from coverlens.operators.metrics import r2, rmse
from coverlens.operators.splitting import IS_TEST, IS_TRAIN, expanding_window_folds
from coverlens.session import register_module_by_value
from coverlens.workspace import materialize

register_module_by_value(__name__)

# With columns scaled to unit norm, a singular value below this counts as exact collinearity.
_RANK_TOLERANCE = 1e-10

INTERCEPT_FOLDS = 5


def with_trend_line(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``slope``, ``intercept`` and ``predicted`` from a fit on each group's training rows."""
    training_premium = f"if({IS_TRAIN}, double(premium), NULL)"
    return df.selectExpr(
        "*",
        f"regr_slope({training_premium}, time_index) {over(group_keys)} AS slope",
        f"regr_intercept({training_premium}, time_index) {over(group_keys)} AS intercept",
    ).selectExpr("*", "intercept + slope * time_index AS predicted")


_MONTH_COUNTS = (
    f"int(count_if({IS_TRAIN})) AS train_months",
    f"int(count_if({IS_TEST})) AS test_months",
)


def fit_trend_lines(
    monthly: DataFrame, keys: Sequence[str], split_date: date
) -> DataFrame:
    """Fit a linear trend per series on the months before ``split_date`` and score both splits."""
    split_df = monthly.selectExpr(
        "*",
        f"{time_index(keys)} AS time_index",
        f"if(premium_month < {literal(split_date)}, 'train', 'test') AS split",
    )
    metric_exprs = (
        f"{metric('premium', 'predicted', condition)} AS {metric.__name__}_{split_name}"
        for split_name, condition in (("train", IS_TRAIN), ("test", IS_TEST))
        for metric in (r2, rmse)
    )
    return (
        with_trend_line(split_df, keys)
        .groupBy(*keys)
        .agg(
            *exprs(
                *_MONTH_COUNTS,
                "max(slope) AS slope",
                "max(intercept) AS intercept",
                *metric_exprs,
            )
        )
        .where("train_months >= 2")
    )


def backtest_trend(
    monthly: DataFrame, keys: Sequence[str], num_folds: int = 5
) -> DataFrame:
    """Compute trend RMSE per expanding-window fold for series with at least two months per block."""
    eligible_df = monthly.selectExpr(
        "*", f"{time_index(keys)} AS time_index", f"count(*) {over(keys)} AS months"
    ).where(f"months >= {2 * (num_folds + 1)}")
    group_keys = [*keys, "fold"]
    return (
        with_trend_line(
            expanding_window_folds(eligible_df, keys, "premium_month", num_folds),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                *_MONTH_COUNTS,
                f"min(premium_month) FILTER (WHERE {IS_TEST}) AS test_from",
                f"max(premium_month) FILTER (WHERE {IS_TEST}) AS test_to",
                f"{rmse('premium', 'predicted', IS_TEST)} AS rmse",
            )
        )
    )


def regression_forecast(
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup = ForecastSetup(),
    *,
    intercept: bool | None = True,
) -> DataFrame:
    """Forecast each gap-free series with its own regression on calendar and lag features.

    If ``intercept`` is None, cross-validation determines per series whether to fit an intercept.
    """
    features = setup.feature_names
    fitted_df = with_coefficients(
        build_model_rows(monthly, keys, setup), keys, features, intercept=intercept
    )
    prediction_expr = f"{linear_prediction(features)} AS predicted"
    return build_forecast_table(
        materialize(fitted_df),
        keys,
        setup,
        lambda df: df.selectExpr("*", prediction_expr),
    )


def with_coefficients(
    df: DataFrame,
    group_keys: Sequence[str],
    features: Sequence[str],
    *,
    intercept: bool | None,
) -> DataFrame:
    """Add the ``coefficients`` of a regression fitted on each group's training months."""
    num_columns = len(features) + 1

    @F.pandas_udf("array<double>")
    def fit_udf(flat_matrices: pd.Series) -> pd.Series:
        return flat_matrices.map(
            lambda values: _fit_coefficients(values.reshape(-1, num_columns), intercept)
        )

    matrix_expr = f"flatten({collect_in_month_order(double_array([*features, 'premium']), IS_TRAIN)})"
    return (
        df.groupBy(*group_keys)
        .agg(
            *exprs(
                f"{matrix_expr} AS training_table", "collect_list(struct(*)) AS months"
            )
        )
        .select(fit_udf("training_table").alias("coefficients"), "months")
        .selectExpr("coefficients", "inline(months)")
    )


def linear_prediction(features: Sequence[str]) -> str:
    """Build a SQL expression that predicts the premium from a row's ``coefficients``."""
    return " + ".join(
        f"coefficients[{i}] * {name}" for i, name in enumerate(["1", *features])
    )


def _fit_coefficients(matrix: np.ndarray, intercept: bool | None) -> np.ndarray:
    """Regress the last column of ``matrix`` on the others and return the intercept and slopes."""
    if intercept is None:
        intercept = _validation_error(matrix, True) <= _validation_error(matrix, False)
    # Subtract the first row before averaging so that a constant column centers to exactly zero.
    offset = (
        matrix[0] + (matrix - matrix[0]).mean(axis=0)
        if intercept
        else np.zeros(matrix.shape[1])
    )
    centered = matrix - offset
    slopes = _solve_min_norm(centered[:, :-1], centered[:, -1])
    return np.append(offset[-1] - offset[:-1] @ slopes, slopes)


def _solve_min_norm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares solution.

    The time index is collinear with year and month, so the solution is never unique. Rank is
    computed on unit-norm columns so that large premiums do not dominate the calendar features.
    """
    norms = np.linalg.norm(x, axis=0)
    norms[norms == 0] = 1
    u, singular_values, vt = np.linalg.svd(x / norms)
    rank = int((singular_values > _RANK_TOLERANCE).sum())
    slopes = vt[:rank].T @ (u[:, :rank].T @ y / singular_values[:rank]) / norms
    null_space = np.linalg.qr((vt[rank:] / norms).T).Q
    return slopes - null_space @ (null_space.T @ slopes)


def _validation_error(matrix: np.ndarray, intercept: bool) -> float:
    fold_errors = []
    for test_indices in np.array_split(
        np.arange(len(matrix)), min(INTERCEPT_FOLDS, len(matrix))
    ):
        coefs = _fit_coefficients(np.delete(matrix, test_indices, axis=0), intercept)
        fold_errors.append(
            np.mean(
                (
                    coefs[0]
                    + matrix[test_indices, :-1] @ coefs[1:]
                    - matrix[test_indices, -1]
                )
                ** 2
            )
        )
    return float(np.mean(fold_errors))
