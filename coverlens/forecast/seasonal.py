"""Seasonal ARIMA(1,1,0)(1,1,0) with a 12-month period, fitted per series.

Let w be the premium after first and seasonal differencing. The model is

    w(t) = ar * w(t-1) + seasonal_ar * w(t-12) - ar * seasonal_ar * w(t-13) + noise.

Its squared error and likelihood depend on a series only through the sums of products of w at
those four lags (Box and Jenkins, 1970). Spark aggregates these sufficient statistics, leaving a
two-parameter optimisation problem per series.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.forecast.series import (
    SEASON_LENGTH,
    ForecastSetup,
    collect_in_month_order,
    filter_complete_series,
)
from coverlens.functions.sql import exprs, literal, over, quoted
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

LAGS = (0, 1, SEASON_LENGTH, SEASON_LENGTH + 1)

# Differencing consumes 13 months, and lagging the differences consumes another 13.
WARM_UP = 2 * (SEASON_LENGTH + 1)

# Relative to the sums of products, differences in squared error below this are rounding noise.
_TIE_TOLERANCE = 1e-13
_REFITS = 20


def differenced(value_at: Callable[[int], str], offset: int = 0) -> str:
    """Return SQL for w ``offset`` months ago, given an expression for the premium at any lag."""
    current, lag1, lag12, lag13 = (value_at(offset + lag) for lag in LAGS)
    return f"double({current} - {lag1} - {lag12} + {lag13})"


def predicted_difference(w_at: Callable[[int], str]) -> str:
    """Return SQL for the model's prediction of w, given an expression for w at any lag."""
    return f"(ar * {w_at(1)} + seasonal_ar * {w_at(SEASON_LENGTH)} - ar * seasonal_ar * {w_at(SEASON_LENGTH + 1)})"


def with_differences(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
) -> DataFrame:
    """Return the complete series with ``w`` and a ``trains`` flag for months before the split."""
    if setup.min_train_months <= WARM_UP:
        raise ValueError(
            f"The seasonal model needs more than {WARM_UP} training months."
        )
    w = differenced(lambda lag: f"lag(premium, {lag}) {over(keys, 'premium_month')}")
    return filter_complete_series(monthly, keys, setup).selectExpr(
        "*", f"{w} AS w", f"premium_month < {literal(setup.split_date)} AS trains"
    )


def _predict_next_premium(value_at: Callable[[int], str]) -> str:
    baseline_expr = f"double({value_at(1)} + {value_at(SEASON_LENGTH)} - {value_at(SEASON_LENGTH + 1)})"
    return f"{baseline_expr} + {predicted_difference(lambda lag: differenced(value_at, lag))}"


def seasonal_forecast(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup = ForecastSetup()
) -> DataFrame:
    """Fit each complete series by least squares and forecast it.

    Training months are predicted one step ahead. Test and future months are forecast recursively
    from the end of the training period.
    """

    @F.pandas_udf("ar double, seasonal_ar double")
    def fit_coefficients(sums: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_fit_least_squares, sums), columns=["ar", "seasonal_ar"]
        )

    lag_exprs = (
        f"lag(w, {lag}) {over(keys, 'premium_month')} AS w{lag}" for lag in LAGS
    )
    train_condition = f"trains AND w{LAGS[-1]} IS NOT NULL"
    sums = ", ".join(
        f"sum(if({train_condition}, w{i} * w{j}, 0))" for i, j in product(LAGS, LAGS)
    )
    models_df = (
        with_differences(monthly, keys, setup)
        .selectExpr("*", *lag_exprs)
        .groupBy(*keys)
        .agg(
            *exprs(
                f"array({sums}) AS sums",
                f"{collect_in_month_order('premium')} AS actuals",
                "int(count_if(trains)) AS trained",
                "min(premium_month) AS first_month",
            )
        )
        .withColumn("fit", fit_coefficients("sums"))
        .selectExpr("*", "fit.*")
    )
    path_expr = (
        f"aggregate(sequence(trained, size(actuals) + {setup.horizon - 1}), "
        "CAST(slice(actuals, 1, trained) AS array<double>), "
        f"(known, t) -> array_append(known, {_predict_next_premium(lambda lag: f'known[t - {lag}]')}))"
    )
    return (
        models_df.selectExpr("*", f"{path_expr} AS path")
        .selectExpr("*", f"explode(sequence({WARM_UP}, size(path) - 1)) AS t")
        .selectExpr(
            *map(quoted, keys),
            "add_months(first_month, t) AS premium_month",
            "CASE WHEN t < trained THEN 'train' WHEN t < size(actuals) THEN 'test' "
            "ELSE 'future' END AS phase",
            "get(actuals, t) AS actual",
            f"{_predict_next_premium(lambda lag: f'path[t - {lag}]')} AS predicted",
            "ar",
            "seasonal_ar",
        )
    )


def _fit_least_squares(sums: np.ndarray) -> tuple[float, float]:
    """Return the least-squares coefficients within [-1, 1], breaking ties by smallest norm.

    The error can have several local minima, so all are enumerated. For a seasonal coefficient s
    the error is A(s) - 2 ar B(s) + ar^2 C(s), which is minimised at ar = B / C. After substituting
    this, the stationary points are the roots of a polynomial in s.
    """
    moments = sums.reshape(4, 4)
    if not moments.trace():
        return 0.0, 0.0
    moments = moments / moments.trace()

    def build_quadratic(i: int, j: int) -> Polynomial:
        return Polynomial(
            [
                moments[i, j],
                -moments[i, j + 2] - moments[i + 2, j],
                moments[i + 2, j + 2],
            ]
        )

    def fit_slope(sum_xy: float, sum_xx: float) -> float:
        return (
            float(np.clip(sum_xy / sum_xx, -1, 1)) if sum_xx > _TIE_TOLERANCE else 0.0
        )

    def fit_seasonal_ar(ar: float) -> float:
        ar_filter = np.array([1, -ar])
        return fit_slope(
            ar_filter @ moments[:2, 2:] @ ar_filter,
            ar_filter @ moments[2:, 2:] @ ar_filter,
        )

    a = build_quadratic(0, 0)
    b = build_quadratic(0, 1)
    c = build_quadratic(1, 1)
    stationary_poly = a.deriv() * c**2 - 2 * b * b.deriv() * c + b**2 * c.deriv()
    # If a whole curve of coefficients fits equally well, the roots give its minimum-norm points.
    min_norm_poly = b * (b.deriv() * c - b * c.deriv()) + Polynomial([0, 1]) * c**3
    edge_values = (-1.0, 0.0, 1.0)
    s_values = [
        *edge_values,
        *map(fit_seasonal_ar, edge_values),
        *_clipped_roots(stationary_poly),
        *_clipped_roots(min_norm_poly),
    ]
    candidates = [(fit_slope(b(s), c(s)), float(s)) for s in s_values]
    errors = np.array([a(s) - 2 * ar * b(s) + ar**2 * c(s) for ar, s in candidates])
    best_candidates = (
        candidates[index]
        for index in np.flatnonzero(errors <= errors.min() + _TIE_TOLERANCE)
    )
    ar, s = min(best_candidates, key=lambda pair: np.hypot(*pair))
    # The roots are approximate, so refine the solution with coordinate descent.
    for _ in range(_REFITS):
        s = fit_seasonal_ar(ar)
        ar = fit_slope(b(s), c(s))
    return ar, s


def _clipped_roots(polynomial: Polynomial) -> np.ndarray:
    return (
        polynomial.trim(_TIE_TOLERANCE * np.abs(polynomial.coef).max())
        .roots()
        .real.clip(-1, 1)
    )
