"""Maximum-likelihood estimates and diagnostics for each series' seasonal model."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.forecast.seasonal import LAGS, WARM_UP, differenced, predicted_difference
from coverlens.forecast.series import (
    SEASON_LENGTH,
    ForecastSetup,
    collect_in_month_order,
    get_longest_runs,
)
from coverlens.functions.numbers import normal_tail
from coverlens.functions.sql import exprs, literal, over, quoted
from coverlens.operators.reshape import union_by_name
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

_ESTIMATE_COLUMNS = (
    "ar",
    "ar_error",
    "seasonal_ar",
    "seasonal_ar_error",
    "sigma2",
    "log_likelihood",
)
_NUM_PARAMETERS = 3
_THIRD_LENGTH_EXPR = "round(n / 3)"

# Minimum run length that leaves more residuals than the model has parameters.
MIN_MONTHS = WARM_UP + _NUM_PARAMETERS + 1

# Grid search over the stationary region, refined iteratively around the best point.
_STATIONARY_LIMIT = 0.9999
_GRID_POINTS = 41
_GRID_REFINEMENTS = 8
_HESSIAN_STEP = 5e-5


def model_summaries(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup = ForecastSetup()
) -> DataFrame:
    """Fit each series' longest run of training ``months`` by exact Gaussian maximum likelihood.

    Each row contains both coefficients with standard errors and p-values, the noise variance, the
    information criteria, and three tests of the one-step residuals: Ljung-Box for autocorrelation
    at lag 1, Jarque-Bera for normality, and the variance ratio of the last third to the first for
    heteroskedasticity. The statistics are null, with a ``reason``, if the run is too short or the
    differenced series is all zeros.
    """
    runs = get_longest_runs(
        monthly.where(f"premium_month < {literal(setup.split_date)}"), keys
    )
    combined_df = union_by_name(
        [
            monthly.selectExpr(*map(quoted, keys), "0 AS months"),
            runs.select(*keys, "months"),
            _fit_models(runs.where(f"months >= {MIN_MONTHS}"), keys),
        ]
    )
    agg_exprs = (
        f"max({name}) AS {name}" for name in combined_df.columns if name not in keys
    )
    reason_expr = f"CASE WHEN months < {MIN_MONTHS} THEN 'too short' WHEN ar IS NULL THEN 'no noise' END"
    return (
        combined_df.groupBy(*keys)
        .agg(*exprs(*agg_exprs))
        .selectExpr("*", f"{reason_expr} AS reason")
    )


def _fit_models(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    @F.pandas_udf(", ".join(f"{name} double" for name in _ESTIMATE_COLUMNS))
    def fit_udf(sums: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_maximize_likelihood, sums, counts), columns=_ESTIMATE_COLUMNS
        )

    def cross_product_sum_expr(i: int, j: int) -> str:
        min_lag, max_lag = sorted((i, j))
        weight = f"(int(t <= observations - {max_lag}) - int(t <= {min_lag}))"
        return f"coalesce(sum(w * ahead{max_lag - min_lag} * {weight}), 0)"

    ordered_window = over(keys, "premium_month")
    lead_offsets = sorted({abs(i - j) for i, j in product(LAGS, LAGS)})
    models = (
        runs.selectExpr(
            "*",
            f"{differenced(lambda lag: f'lag(premium, {lag}) {ordered_window}')} AS w",
        )
        .where("w IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() {ordered_window} AS t",
            f"int(count(*) {over(keys)}) AS observations",
            *(
                f"lead(w, {offset}) {ordered_window} AS ahead{offset}"
                for offset in lead_offsets
            ),
        )
        .groupBy(*keys, "observations")
        .agg(
            *exprs(
                f"array({', '.join(cross_product_sum_expr(*lags) for lags in product(LAGS, LAGS))}) AS sums",
                f"{collect_in_month_order('w')} AS w",
            )
        )
        .withColumn("fit", fit_udf("sums", "observations"))
        .selectExpr(*map(quoted, keys), "observations", "fit.*", "w")
    )
    deviance = "-2 * log_likelihood"
    # Bartlett's statistic for two equal-sized samples, approximately chi-squared with 1 d.f.
    bartlett = f"({_THIRD_LENGTH_EXPR} - 0.5) * ln(try_divide(pow(variance_ratio + 1, 2), 4 * variance_ratio))"
    return _with_residual_statistics(models, keys).selectExpr(
        *map(quoted, keys),
        "observations",
        "ar",
        "ar_error",
        f"2 * {normal_tail('ar / ar_error')} AS ar_p",
        "seasonal_ar",
        "seasonal_ar_error",
        f"2 * {normal_tail('seasonal_ar / seasonal_ar_error')} AS seasonal_ar_p",
        "sigma2",
        "log_likelihood",
        f"{deviance} + {2 * _NUM_PARAMETERS} AS aic",
        f"{deviance} + {_NUM_PARAMETERS} * ln(observations) AS bic",
        f"{deviance} + {2 * _NUM_PARAMETERS} * ln(ln(observations)) AS hqic",
        "n * (n + 2) * try_divide(pow(correlation, 2), n - 1) AS ljung_box",
        f"2 * {normal_tail('sqrt(ljung_box)')} AS ljung_box_p",
        "n / 6 * (pow(skew, 2) + pow(excess_kurtosis, 2) / 4) AS jarque_bera",
        "exp(-jarque_bera / 2) AS jarque_bera_p",
        "skew",
        "excess_kurtosis + 3 AS kurtosis",
        "variance_ratio",
        f"2 * {normal_tail(f'sqrt(abs({bartlett}))')} AS variance_ratio_p",
    )


def _with_residual_statistics(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    residual_expr = f"w[t] - {predicted_difference(lambda lag: f'w[t - {lag}]')}"
    return (
        models.selectExpr(
            "*", f"posexplode(sequence({LAGS[-1]}, observations - 1)) AS (place, t)"
        )
        .selectExpr(
            "* EXCEPT (w)",
            f"{residual_expr} AS residual",
            f"observations - {LAGS[-1]} AS n",
        )
        .selectExpr("*", f"residual - avg(residual) {over(keys)} AS centred")
        .selectExpr("*", f"lag(centred) {over(keys, 't')} AS previous")
        .groupBy(*keys, "observations", "n", *_ESTIMATE_COLUMNS)
        .agg(
            *exprs(
                "try_divide(sum(centred * previous), sum(centred * centred)) AS correlation",
                "skewness(residual) AS skew",
                "kurtosis(residual) AS excess_kurtosis",
                f"try_divide(sum(pow(residual, 2)) FILTER (WHERE place >= n - {_THIRD_LENGTH_EXPR}), "
                f"sum(pow(residual, 2)) FILTER (WHERE place < {_THIRD_LENGTH_EXPR})) AS variance_ratio",
            )
        )
    )


def _maximize_likelihood(sums: np.ndarray, n: int) -> tuple[float, ...]:
    """Estimate ``_ESTIMATE_COLUMNS``, with standard errors from the Hessian at the maximum."""
    moments = sums.reshape(4, 4)
    if not moments[0, 0]:
        return (np.nan,) * len(_ESTIMATE_COLUMNS)

    def noise_variance(ar: np.ndarray, seasonal_ar: np.ndarray) -> np.ndarray:
        weights = np.array([np.ones_like(ar), -ar, -seasonal_ar, ar * seasonal_ar])
        return (
            np.einsum("i...,ij,j...->...", weights, moments, weights).clip(min=1e-300)
            / n
        )

    def log_likelihood(ar: np.ndarray, seasonal_ar: np.ndarray) -> np.ndarray:
        # Determinant of the inverse covariance matrix, derived from the roots of both AR factors.
        determinant = (
            (1 - ar**2)
            * (1 - seasonal_ar**2) ** SEASON_LENGTH
            * (1 - ar**SEASON_LENGTH * seasonal_ar) ** 2
        )
        return (
            np.log(determinant)
            - n * (np.log(2 * np.pi * noise_variance(ar, seasonal_ar)) + 1)
        ) / 2

    def build_grid(center: np.ndarray, radius: float, num_points: int) -> np.ndarray:
        return np.array(
            np.meshgrid(*np.linspace(center - radius, center + radius, num_points).T)
        )

    best_params = np.zeros(2)
    for refinement in range(_GRID_REFINEMENTS):
        points = build_grid(best_params, 8.0**-refinement, _GRID_POINTS).reshape(2, -1)
        points = points.clip(-_STATIONARY_LIMIT, _STATIONARY_LIMIT)
        best_params = points[:, log_likelihood(*points).argmax()]

    stencil_values = (
        log_likelihood(*build_grid(best_params, _HESSIAN_STEP, 3)) / _HESSIAN_STEP**2
    )
    second_diff = np.array([1, -2, 1])
    first_diff = np.array([-0.5, 0, 0.5])
    mixed_partial = first_diff @ stencil_values @ first_diff
    information = -np.array(
        [
            [stencil_values[1] @ second_diff, mixed_partial],
            [mixed_partial, stencil_values[:, 1] @ second_diff],
        ]
    )
    is_positive_definite = np.linalg.eigvalsh(information).min() > 0
    std_errors = (
        np.sqrt(np.linalg.inv(information).diagonal())
        if is_positive_definite
        else (np.nan, np.nan)
    )
    estimates = (
        best_params[0],
        std_errors[0],
        best_params[1],
        std_errors[1],
        noise_variance(*best_params),
        log_likelihood(*best_params),
    )
    return tuple(map(float, estimates))
