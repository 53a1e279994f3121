"""Recursive multi-step forecasting with a one-step-ahead model."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from coverlens.forecast.series import ForecastSetup
from coverlens.functions.sql import double_array, literal, over, quoted
from coverlens.operators.metrics import regression_scores
from coverlens.operators.reshape import union_by_name

# Adds a ``predicted`` column to a DataFrame of monthly features.
type Predictor = Callable[[DataFrame], DataFrame]


def build_forecast_table(
    df: DataFrame, keys: Sequence[str], setup: ForecastSetup, predict: Predictor
) -> DataFrame:
    """Return actual and predicted premium by month for the 'train', 'test' and 'future' phases.

    Observed months are predicted from actual lags. Future months are forecast recursively from
    each series' last month, using earlier predictions as lags.
    """
    key_cols = list(map(quoted, keys))
    observed_df = predict(df).selectExpr(
        *key_cols, "premium_month", "split AS phase", "premium AS actual", "predicted"
    )
    future_df = _forecast_recursively(
        df.filter(f"premium_month = {setup.last_month}"), setup, predict
    )
    return union_by_name(
        [
            observed_df,
            future_df.selectExpr(
                *key_cols, "premium_month", "'future' AS phase", "predicted"
            ),
        ]
    )


def backtest_forecasts(
    df: DataFrame, keys: Sequence[str], setup: ForecastSetup, predict: Predictor
) -> DataFrame:
    """Run a rolling-origin backtest of each test month at 1 to ``horizon`` ``months_ahead``.

    Each forecast uses actuals up to its ``origin_month``, which is the last training month or
    later. All origins are forecast together.
    """
    key_cols = list(map(quoted, keys))
    first_origin = f"add_months({literal(setup.split_date)}, -1)"
    origins_df = df.filter(f"premium_month >= {first_origin}").selectExpr(
        "*",
        "premium_month AS origin_month",
        "collect_list(premium) "
        f"{over(keys, 'premium_month', f'ROWS BETWEEN 1 FOLLOWING AND {setup.horizon} FOLLOWING')}"
        " AS outcomes",
    )
    return (
        _forecast_recursively(origins_df.filter("size(outcomes) > 0"), setup, predict)
        .filter("months_ahead <= size(outcomes)")
        .selectExpr(
            *key_cols,
            "origin_month",
            "months_ahead",
            "premium_month",
            "outcomes[months_ahead - 1] AS actual",
            "predicted",
        )
    )


def _forecast_recursively(
    origins_df: DataFrame, setup: ForecastSetup, predict: Predictor
) -> DataFrame:
    """Forecast ``horizon`` months from each row, using only projections between predictions."""
    time_varying_cols = {"premium_month", "premium", "split", *setup.feature_names}
    static_cols = [
        quoted(name) for name in origins_df.columns if name not in time_varying_cols
    ]
    state_df = origins_df.selectExpr(
        *static_cols,
        "add_months(premium_month, 1) AS premium_month",
        "time_index + 1 AS time_index",
        f"{double_array(['premium', *setup.lags])} AS newest_first",
    )
    for _ in range(setup.horizon):
        features_df = state_df.selectExpr(
            "*",
            *(f"{expr} AS {name}" for name, expr in setup.calendar_parts.items()),
            *(f"newest_first[{idx}] AS {name}" for idx, name in enumerate(setup.lags)),
        )
        state_df = predict(features_df).selectExpr(
            *static_cols,
            "add_months(premium_month, 1) AS premium_month",
            "time_index + 1 AS time_index",
            "concat(array(predicted), newest_first) AS newest_first",
        )
    return state_df.selectExpr(
        "*", f"posexplode(slice(newest_first, 1, {setup.horizon})) AS (back, predicted)"
    ).selectExpr(
        *static_cols,
        "add_months(premium_month, -1 - back) AS premium_month",
        f"{setup.horizon} - back AS months_ahead",
        "predicted",
    )


def scores(forecast_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute training and test RMSE and R2 for each series."""
    return regression_scores(forecast_df, [*keys, "phase"]).selectExpr(
        *map(quoted, keys), "phase", "int(rows) AS months", "rmse", "r2"
    )


def compare(forecasts: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compute :func:`scores` for named forecasts and flag each series' ``best`` by test RMSE."""
    combined_df = union_by_name(
        forecast_df.selectExpr("*", f"{literal(name)} AS model")
        for name, forecast_df in forecasts.items()
    )
    best_expr = f"min(if(phase = 'test', struct(rmse, model), NULL)) {over(keys)}"
    return scores(combined_df, [*keys, "model"]).selectExpr(
        "*", f"model <=> ({best_expr}).model AS best"
    )
