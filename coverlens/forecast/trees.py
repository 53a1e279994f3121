"""Random forest and gradient-boosted tree forecasts, with one model per pool of series."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.folds import assign_rolling_origin_folds
from coverlens.forecast.pools import SeriesPools, Setting
from coverlens.forecast.series import ForecastSetup, build_model_rows
from coverlens.forecast.stored_trees import StoredTrees
from coverlens.functions.numbers import deterministic_sum
from coverlens.functions.sql import exprs
from coverlens.sources.storage import Releases
from coverlens.workspace import materialize

FOREST_GRID = tuple(
    ForestSetting(*values) for values in product((100, 500), (5, None), (1, 2))
)
TUNING_FOLDS = 3


class TreeForecast(NamedTuple):
    """A forecast table with the hyperparameters and features used to produce it."""

    table: DataFrame
    setting: Setting
    features: list[str]


def tree_forecast(
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup,
    setting: Setting,
    store: Releases | None = None,
) -> TreeForecast:
    """Forecast every gap-free series using the given hyperparameters and all features.

    If ``store`` is given, the fitted model is saved to it as a new version.
    """
    pools = SeriesPools(build_model_rows(monthly, keys, setup), keys, setup)
    return _final_forecast(monthly, pools, setting, setup.feature_names, store)


def _final_forecast(
    monthly: DataFrame,
    pools: SeriesPools,
    setting: Setting,
    features: list[str],
    store: Releases | None,
) -> TreeForecast:
    if store is None and pools.fits_a_task(setting):
        return TreeForecast(pools.forecast(setting, features), setting, features)
    model = StoredTrees.fit(pools, setting, features)
    if store:
        store.commit(model.save)
    return stored_forecast(monthly, pools.keys, pools.setup, model)


def stored_forecast(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup, model: StoredTrees
) -> TreeForecast:
    """Forecast every gap-free series with an already fitted model."""
    forecast_df = materialize(model.forecast(monthly, keys, setup))
    return TreeForecast(forecast_df, model.setting, list(model.features))


def boosted_forecast(
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup = ForecastSetup(),
    setting: BoostedSetting = BoostedSetting(),
) -> TreeForecast:
    """Forecast every gap-free series with gradient-boosted trees."""
    return tree_forecast(monthly, keys, setup, setting)


def validation_errors(
    model_rows: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup,
    grid: Sequence[Setting],
    folds: int,
) -> list[float]:
    """Return each setting's rolling-origin cross-validation MSE, weighting all series equally."""
    pools = SeriesPools(
        assign_rolling_origin_folds(model_rows, setup, folds), keys, setup, folds
    )
    mse_expr = (
        f"{deterministic_sum('pow((premium - predicted) / scale, 2)')} / count(*)"
    )
    mse_by_setting = dict(
        pools.predictions(grid).groupBy("setting").agg(*exprs(mse_expr)).collect()
    )
    return [mse_by_setting.get(index, 0.0) for index in range(len(grid))]


def forest_forecast(
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup = ForecastSetup(),
    grid: Sequence[ForestSetting] = FOREST_GRID,
    folds: int = TUNING_FOLDS,
    store: Releases | None = None,
) -> TreeForecast:
    """Forecast every gap-free series with a random forest tuned by grid search over ``grid``.

    The least important feature is dropped and the forest refitted until half of the features
    remain (recursive feature elimination; Guyon et al., 2002). Hyperparameters and features are
    selected jointly across all pools. If ``store`` is given, the final model is saved to it as a
    new version.
    """
    model_rows = build_model_rows(monthly, keys, setup)
    features = setup.feature_names
    setting = grid[0]
    pools = SeriesPools(model_rows, keys, setup)
    if pools.count and len(grid) > 1:
        errors = validation_errors(model_rows, keys, setup, grid, folds)
        setting = grid[errors.index(min(errors))]
    while pools.count and len(features) > len(setup.feature_names) // 2:
        importances = pools.importances(setting, features)
        del features[importances.index(min(importances))]
    return _final_forecast(monthly, pools, setting, features, store)
