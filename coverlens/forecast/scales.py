"""Standardise series that share a model.

Each series is linearly detrended and divided by its standard deviation, so series of different
magnitudes can train the same model and tree forecasts can extrapolate beyond the training range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverlens.forecast.linear import with_trend_line
from coverlens.forecast.series import ForecastSetup
from coverlens.functions.sql import over
from coverlens.operators.splitting import IS_TRAIN


def with_scales(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's ``intercept``, ``slope`` and ``scale``, computed from training rows only."""
    stddev_expr, min_expr, max_expr = (
        f"{agg_func}(if({IS_TRAIN}, double(premium), NULL)) {over(group_cols)}"
        for agg_func in ("stddev_pop", "min", "max")
    )
    return with_trend_line(df, group_cols).selectExpr(
        "* EXCEPT (predicted)",
        f"if({min_expr} < {max_expr}, {stddev_expr}, 1D) AS scale",
    )


def _trend(lag: int = 0) -> str:
    return f"(intercept + slope * (time_index - {lag}))"


def standardised(premium: str, lag: int = 0) -> str:
    """Return SQL to standardise a premium, rounded so trees don't split on floating-point noise."""
    return f"rint(({premium} - {_trend(lag)}) / scale * 1e9) / 1e9"


def unstandardised(value: str) -> str:
    """Return SQL to convert a standardised value back to a premium."""
    return f"{_trend()} + scale * {value}"


def inputs(setup: ForecastSetup, features: Sequence[str] | None = None) -> str:
    """Return a SQL array of the given features (all by default), with the lags standardised."""
    lag_exprs = {
        lag_col: standardised(lag_col, lag)
        for lag, lag_col in enumerate(setup.lags, start=1)
    }
    feature_exprs = (
        lag_exprs.get(name, f"double({name})")
        for name in features or setup.feature_names
    )
    return f"array({', '.join(feature_exprs)})"
