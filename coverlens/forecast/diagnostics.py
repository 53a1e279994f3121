"""Time series diagnostics: autocorrelation, unit root tests and seasonal decomposition."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.forecast.series import (
    SEASON_LENGTH,
    collect_in_month_order,
    repartition_by_series,
)
from coverlens.functions.dates import month_number
from coverlens.functions.numbers import normal_cdf, polynomial
from coverlens.functions.sql import exprs, literal, over, quoted
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# Standard normal quantile for a two-sided 95% confidence band.
Z_95 = 1.959964

MIN_TEST_MONTHS = 24

# With columns scaled to unit norm, a residual norm below this counts as linear dependence.
_RANK_TOLERANCE = 1e-10

# MacKinnon (1994), one variable with a constant. Within the given range, the p-value is the normal
# CDF of the first polynomial up to the switch point and of the second polynomial above it.
_MACKINNON_SMALL_P = (2.1659, 1.4412, 0.038269)
_MACKINNON_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
_MACKINNON_SWITCH = -1.61
_MACKINNON_RANGE = (-18.83, 2.74)


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, term) -> total + term)"


def _compute_correlograms(
    monthly: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """Compute the length ``n`` and autocorrelations ``r`` of each non-constant series."""
    series_window = over(keys)
    ordered_window = over(keys, "premium_month")
    lags = range(max_lag + 1)
    centered_df = repartition_by_series(monthly, keys).selectExpr(
        "*",
        f"double(premium) - double(sum(premium) {series_window}) / count(*) {series_window} AS d",
    )
    acf_exprs = ", ".join(f"try_divide(sum(d * d{lag}), sum(d * d))" for lag in lags)
    return (
        centered_df.selectExpr(
            "*", *(f"lag(d, {lag}) {ordered_window} AS d{lag}" for lag in lags)
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "int(count(*)) AS n",
                f"array_compact(array({acf_exprs})) AS r",
                "min(premium) < max(premium) AS varies",
            )
        )
        .where("varies")
    )


def autocorrelations(
    monthly: DataFrame, keys: Sequence[str], max_lag: int = 24
) -> DataFrame:
    """Compute each series' ACF by lag with Bartlett's 95% confidence band. Gaps are ignored."""
    prior_acf_sum_squares = _array_sum("transform(slice(r, 2, lag_no - 1), x -> x * x)")
    band_expr = f"{literal(Z_95)} * sqrt((1 + 2 * {prior_acf_sum_squares}) / n)"
    return (
        _compute_correlograms(monthly, keys, max_lag)
        .selectExpr("*", "posexplode(r) AS (lag_no, acf)")
        .selectExpr(
            *map(quoted, keys),
            "lag_no",
            "acf",
            f"if(lag_no = 0, 0D, {band_expr}) AS band",
        )
    )


def partial_autocorrelations(
    monthly: DataFrame, keys: Sequence[str], max_lag: int = 24
) -> DataFrame:
    """Compute each series' PACF by lag using the Durbin-Levinson recursion."""
    # The accumulator holds the AR coefficients of the current order and the PACF values so far.
    ar_order = "size(state.phi)"
    predicted_acf = _array_sum(
        f"transform(state.phi, (phi, j) -> phi * r[{ar_order} - j])"
    )
    variance = f"1 - {_array_sum('transform(state.phi, (phi, j) -> phi * r[j + 1])')}"
    next_state = (
        "struct(array_append(zip_with(state.phi, reverse(state.phi), (a, b) -> a - last * b), last)"
        " AS phi, array_append(state.found, last) AS found)"
    )
    pacf_expr = (
        "aggregate(slice(r, 2, int(n div 2) - 1), "
        "struct(CAST(array() AS array<double>) AS phi, array(1D) AS found), "
        f"(state, acf) -> transform(array((acf - {predicted_acf}) / ({variance})), "
        f"last -> {next_state})[0]).found"
    )
    return (
        _compute_correlograms(monthly, keys, max_lag)
        .selectExpr("*", f"posexplode({pacf_expr}) AS (lag_no, pacf)")
        .selectExpr(
            *map(quoted, keys),
            "lag_no",
            "pacf",
            f"if(lag_no = 0, 0D, {literal(Z_95)} / sqrt(n)) AS band",
        )
    )


def unit_root_tests(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series. A small p-value suggests stationarity.

    Results are null if the series is too short or its regression matrix is rank-deficient.
    """

    @F.pandas_udf("used_lags int, statistic double")
    def adf_udf(changes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_dickey_fuller, changes), columns=["used_lags", "statistic"]
        )

    small_p_expr = polynomial("statistic", _MACKINNON_SMALL_P)
    large_p_expr = polynomial("statistic", _MACKINNON_LARGE_P)
    min_statistic, max_statistic = _MACKINNON_RANGE
    diff_expr = f"double(premium - lag(premium) {over(keys, 'premium_month')})"
    return (
        repartition_by_series(monthly, keys)
        .selectExpr("*", f"{diff_expr} AS change")
        .groupBy(*keys)
        .agg(
            *exprs(
                "int(count(premium)) AS months",
                f"{collect_in_month_order('change', 'change IS NOT NULL')} AS changes",
            )
        )
        .withColumn("test", adf_udf("changes"))
        .selectExpr(*map(quoted, keys), "months", "test.*")
        .selectExpr(
            "*",
            f"if(statistic <= {_MACKINNON_SWITCH}, {small_p_expr}, {large_p_expr}) AS z",
        )
        .selectExpr(
            "* EXCEPT (z)",
            f"CASE WHEN statistic < {min_statistic} THEN 0D WHEN statistic > {max_statistic} THEN 1D "
            f"ELSE bround({normal_cdf('z')}, 2) END AS p_value",
        )
    )


def _dickey_fuller(changes: np.ndarray) -> tuple[int | None, float | None]:
    """Return the lag order with the lowest AIC and the lagged level's t-statistic at that order."""
    num_months = len(changes) + 1
    if num_months < MIN_TEST_MONTHS:
        return None, None
    levels = np.cumsum(changes) - changes

    def compute_r_factor(num_lags: int, level_last: bool) -> np.ndarray:
        lagged_diffs = [
            changes[num_lags - lag : len(changes) - lag]
            for lag in range(1, num_lags + 1)
        ]
        regressors = (
            [*lagged_diffs, levels[num_lags:]]
            if level_last
            else [levels[num_lags:], *lagged_diffs]
        )
        matrix = np.column_stack(
            [np.ones(len(changes) - num_lags), *regressors, changes[num_lags:]]
        )
        return np.linalg.qr(
            matrix / np.linalg.norm(matrix, axis=0).clip(min=1e-300), mode="r"
        )

    # The candidate models are nested, so one QR decomposition gives every residual sum of squares.
    max_lag = min(ceil(12 * (num_months / 100) ** 0.25), num_months // 2 - 2)
    full_r = compute_r_factor(max_lag, level_last=False)
    num_rows = len(changes) - max_lag
    if np.abs(full_r.diagonal()).min() < _RANK_TOLERANCE:
        return None, None
    rss = np.cumsum(full_r[::-1, -1] ** 2)[::-1][2:]
    num_lags = int(np.argmin(num_rows * np.log(rss) + 2 * np.arange(max_lag + 1)))

    best_r = compute_r_factor(num_lags, level_last=True)
    degrees_of_freedom = len(changes) - num_lags - (num_lags + 2)
    level_effect = np.sign(best_r[-2, -2]) * best_r[-2, -1]
    return num_lags, float(
        level_effect / abs(best_r[-1, -1]) * np.sqrt(degrees_of_freedom)
    )


def decompose(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each series into trend, seasonal and residual components by classical decomposition.

    The trend is a centered twelve-month moving average and needs thirteen consecutive months.
    Every series gets an additive model; strictly positive series also get a multiplicative one.
    """
    half_season = SEASON_LENGTH // 2

    def centered_window(half_width: int) -> str:
        frame = f"RANGE BETWEEN {half_width} PRECEDING AND {half_width} FOLLOWING"
        return over(keys, "month_number", frame)

    def remove_component(value: str, component: str) -> str:
        return f"if(model = 'additive', {value} - {component}, try_divide({value}, {component}))"

    weighted_sum = f"double(sum(premium) {centered_window(half_season)} + sum(premium) {centered_window(half_season - 1)})"
    model_keys = [*keys, "model"]
    # Each row repeats its calendar month's average, so divide by that month's row count.
    seasonal_mean = f"sum(average / same_month) {over(model_keys)} / {SEASON_LENGTH}"
    non_null_month_count = (
        f"round(sum(if(average IS NULL, 0, 1 / same_month)) {over(model_keys)})"
    )
    return (
        repartition_by_series(monthly, keys)
        .selectExpr("*", f"{month_number('premium_month')} AS month_number")
        .selectExpr(
            "*",
            "month(premium_month) AS month_no",
            f"if(count(*) {centered_window(half_season)} > {SEASON_LENGTH}, {weighted_sum} / {2 * SEASON_LENGTH}, NULL) AS trend",
            f"min(premium) {over(keys)} > 0 AS is_positive",
        )
        .selectExpr("*", "explode(array('additive', 'multiplicative')) AS model")
        .where("is_positive OR model = 'additive'")
        .selectExpr("*", f"{remove_component('double(premium)', 'trend')} AS detrended")
        .selectExpr(
            "*",
            f"avg(detrended) {over([*model_keys, 'month_no'])} AS average",
            f"count(*) {over([*model_keys, 'month_no'])} AS same_month",
        )
        .selectExpr(
            "*",
            f"if({non_null_month_count} = {SEASON_LENGTH}, {seasonal_mean}, NULL) AS centre",
        )
        .selectExpr(
            *map(quoted, keys),
            "premium_month",
            "model",
            "premium",
            "trend",
            f"{remove_component('average', 'centre')} AS seasonal",
            f"{remove_component('detrended', 'seasonal')} AS residual",
        )
    )
