"""Jobs that analyse and forecast monthly premiums by product and zone."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from coverlens.forecast import (
    diagnostics,
    likelihood,
    linear,
    planning,
    recursion,
    search,
    seasonal,
    series,
    trees,
)
from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.planning import PlanSetup
from coverlens.forecast.pools import SeriesPools
from coverlens.forecast.regressors import Forecaster
from coverlens.forecast.search import SearchGrid
from coverlens.forecast.series import ForecastSetup
from coverlens.forecast.stored_trees import StoredTrees
from coverlens.forecast.trees import TreeForecast
from coverlens.functions.sql import literal
from coverlens.operators.metrics import regression_scores
from coverlens.operators.reshape import union_by_name, unpivot_measures
from coverlens.plans.reporting import publish_report
from coverlens.plans.sales import zone_premium_levels
from coverlens.sales.lines import select_health_lines
from coverlens.sales.monthly import SERIES_KEY, build_premium_series
from coverlens.sales.overview import ZONE_SERIES_KEY
from coverlens.session import run_in_parallel
from coverlens.settings import SERIES_CUT_OFF, SPLIT_YEAR
from coverlens.sources.releases import NamedTables
from coverlens.sources.storage import (
    Folder,
    Releases,
    resolve_output_folder,
    publish_table,
)
from coverlens.sources.tables import RawTables
from coverlens.workspace import materialize

__all__ = [
    "monthly_premium",
    "lag_features",
    "stationarity_screen",
    "stationarity_by_transform",
    "autocorrelation",
    "partial_autocorrelation",
    "seasonal_decomposition",
    "trend_regression",
    "expanding_backtest",
    "seasonal_model_summary",
    "main_product_diagnostics",
    "premium_forecast_linear",
    "premium_forecast_seasonal",
    "premium_forecast_forest",
    "premium_forecast_boosted",
    "main_product_forecast",
    "forecast_comparison",
    "forecast_horizon_errors",
    "forecast_grid_search",
    "premium_plan",
]

SPLIT_DATE = date(SPLIT_YEAR, 1, 1)

FORECASTERS = {
    "linear": linear.regression_forecast,
    "seasonal": seasonal.seasonal_forecast,
    "forest": lambda *args: trees.forest_forecast(*args).table,
    "boosted": lambda *args: trees.boosted_forecast(*args).table,
}


def monthly_premium(
    spark: SparkSession,
    source_dir: str,
    *,
    zone: str | None = None,
    cut_off: date = SERIES_CUT_OFF,
) -> DataFrame:
    """Aggregate the ledger into one monthly premium series per product and unified zone."""
    ledger_df = RawTables(spark, source_dir)["ledger"]
    return build_premium_series(
        select_health_lines(ledger_df, before=cut_off, zone=zone)
    )


def lag_features(
    spark: SparkSession,
    source_dir: str,
    *,
    lag_count: int = 12,
    cut_date: date = SPLIT_DATE,
    features: str = "both",
) -> DataFrame:
    """Add calendar, lag, difference and log features and the train/test split to each series.

    ``features`` is 'calendar', 'lags' or 'both'.
    """
    setup = ForecastSetup(lag_count, features=features)
    return series.with_features(
        monthly_premium(spark, source_dir), SERIES_KEY, setup, cut_date
    )


def stationarity_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test each monthly premium series for a unit root."""
    return diagnostics.unit_root_tests(monthly_premium(spark, source_dir), SERIES_KEY)


def stationarity_by_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether differencing or a log transform removes the unit root from each series."""
    transformed_df = series.apply_transforms(
        monthly_premium(spark, source_dir), SERIES_KEY
    )
    return diagnostics.unit_root_tests(transformed_df, [*SERIES_KEY, "transform"])


def autocorrelation(
    spark: SparkSession, source_dir: str, *, max_lag: int = 24
) -> DataFrame:
    """Compute the autocorrelation of each monthly premium series, with 95% confidence bands."""
    return diagnostics.autocorrelations(
        monthly_premium(spark, source_dir), SERIES_KEY, max_lag
    )


def partial_autocorrelation(
    spark: SparkSession, source_dir: str, *, max_lag: int = 24
) -> DataFrame:
    """Compute the partial autocorrelation of each series to guide lag selection."""
    return diagnostics.partial_autocorrelations(
        monthly_premium(spark, source_dir), SERIES_KEY, max_lag
    )


def seasonal_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each series into trend, seasonality and residual (additive and multiplicative)."""
    return diagnostics.decompose(monthly_premium(spark, source_dir), SERIES_KEY)


def trend_regression(
    spark: SparkSession, source_dir: str, *, cut_date: date = SPLIT_DATE
) -> DataFrame:
    """Fit a linear trend to each series and evaluate it on the training and test periods."""
    return linear.fit_trend_lines(
        monthly_premium(spark, source_dir), SERIES_KEY, cut_date
    )


def expanding_backtest(
    spark: SparkSession, source_dir: str, *, folds: int = 5
) -> DataFrame:
    """Backtest the linear trend of each series with expanding-window cross-validation."""
    return linear.backtest_trend(monthly_premium(spark, source_dir), SERIES_KEY, folds)


def seasonal_model_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
) -> DataFrame:
    """Summarise the maximum-likelihood fit of the seasonal model for each series."""
    return likelihood.model_summaries(
        _materialize_monthly_series(spark, source_dir, zone, setup), SERIES_KEY, setup
    )


def main_product_diagnostics(
    spark: SparkSession,
    source_dir: str,
    *,
    zone_name: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
) -> DataFrame:
    """Run all five diagnostics on each main product's premium, overall and per zone.

    Each row holds one ``measure`` of one ``diagnostic``. ``zone_name`` filters the report to the
    total across zones ('all'), a legacy zone such as 'M1/2', or a unified zone such as 'CAN'.
    """
    zone_levels_df = zone_premium_levels(spark, source_dir, cut_off=setup.cut_off)
    filtered_df = (
        zone_levels_df.filter(f"zone_name = {literal(zone_name)}")
        if zone_name
        else zone_levels_df
    )
    inputs = materialize(filtered_df), ZONE_SERIES_KEY
    results = {
        "stationarity_screen": diagnostics.unit_root_tests(*inputs),
        "autocorrelation": diagnostics.autocorrelations(*inputs),
        "partial_autocorrelation": diagnostics.partial_autocorrelations(*inputs),
        "seasonal_decomposition": diagnostics.decompose(*inputs),
        "seasonal_model_summary": likelihood.model_summaries(*inputs, setup),
    }
    key_columns = [*ZONE_SERIES_KEY, "diagnostic", "lag_no", "premium_month", "model"]
    labelled_dfs = (
        df.selectExpr("*", f"{literal(name)} AS diagnostic")
        for name, df in results.items()
    )
    return union_by_name(
        unpivot_measures(df, key_columns) for df in labelled_dfs
    ).select(*key_columns, "measure", "value")


def _materialize_monthly_series(
    spark: SparkSession, source_dir: str, zone: str | None, setup: ForecastSetup
) -> DataFrame:
    return materialize(
        monthly_premium(spark, source_dir, zone=zone, cut_off=setup.cut_off)
    )


def _publish_forecast(
    forecast_df: DataFrame,
    monthly: DataFrame,
    setup: ForecastSetup,
    output: Folder,
    job: str,
    keys: Sequence[str] = SERIES_KEY,
    **report_fields: Any,
) -> DataFrame:
    """Publish a forecast and a report of its scores and skipped series."""
    published_df = publish_table(forecast_df, output / job)
    publish_report(
        output,
        job,
        scores=recursion.scores(published_df, keys),
        skipped=series.get_skipped_series(monthly, keys, setup),
        **report_fields,
    )
    return published_df


def _get_selected_params(forecast: TreeForecast) -> dict[str, Any]:
    return {**asdict(forecast.setting), "features": forecast.features}


def premium_forecast_linear(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
    intercept: bool | None = True,
) -> DataFrame:
    """Forecast each gap-free series with a separate regression on calendar and lag features.

    If ``intercept`` is None, cross-validation determines per series whether to fit an intercept.
    """
    monthly = _materialize_monthly_series(spark, source_dir, zone, setup)
    forecast_df = linear.regression_forecast(
        monthly, SERIES_KEY, setup, intercept=intercept
    )
    output = resolve_output_folder(spark, output_dir)
    return _publish_forecast(
        forecast_df, monthly, setup, output, "premium_forecast_linear"
    )


def premium_forecast_seasonal(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
) -> DataFrame:
    """Forecast each gap-free series with a separate seasonal autoregressive model."""
    monthly = _materialize_monthly_series(spark, source_dir, zone, setup)
    forecast_df = seasonal.seasonal_forecast(monthly, SERIES_KEY, setup)
    output = resolve_output_folder(spark, output_dir)
    return _publish_forecast(
        forecast_df, monthly, setup, output, "premium_forecast_seasonal"
    )


def premium_forecast_forest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
    grid: Sequence[ForestSetting] = trees.FOREST_GRID,
    folds: int = trees.TUNING_FOLDS,
    name: str | None = None,
    stored_model: str | None = None,
) -> DataFrame:
    """Forecast each gap-free series with a tuned random forest and feature selection.

    Hyperparameters are tuned on ``folds`` rolling origins within the training period. The model is
    saved if ``name`` is set. Pass ``stored_model`` to forecast from newer data without refitting.
    """
    output = resolve_output_folder(spark, output_dir)
    monthly = _materialize_monthly_series(spark, source_dir, zone, setup)
    if stored_model:
        forest_result = trees.stored_forecast(
            monthly, SERIES_KEY, setup, _load_stored_trees(output, stored_model)
        )
    else:
        store = get_forecaster_versions(output, name) if name else None
        forest_result = trees.forest_forecast(
            monthly, SERIES_KEY, setup, grid, folds, store
        )
    selected_features_expr = (
        f"{literal(','.join(sorted(forest_result.features)))} AS kept_features"
    )
    return _publish_forecast(
        forest_result.table.selectExpr("*", selected_features_expr),
        monthly,
        setup,
        output,
        "premium_forecast_forest",
        setting=_get_selected_params(forest_result),
    )


def premium_forecast_boosted(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
    setting: BoostedSetting = BoostedSetting(),
    name: str | None = None,
    stored_model: str | None = None,
) -> DataFrame:
    """Forecast each gap-free series with gradient-boosted trees.

    The model is saved if ``name`` is set. Pass ``stored_model`` to forecast without refitting.
    """
    output = resolve_output_folder(spark, output_dir)
    monthly = _materialize_monthly_series(spark, source_dir, zone, setup)
    if stored_model:
        boosted_result = trees.stored_forecast(
            monthly, SERIES_KEY, setup, _load_stored_trees(output, stored_model)
        )
    else:
        store = get_forecaster_versions(output, name) if name else None
        boosted_result = trees.tree_forecast(monthly, SERIES_KEY, setup, setting, store)
    return _publish_forecast(
        boosted_result.table, monthly, setup, output, "premium_forecast_boosted"
    )


def get_forecaster_versions(output: Folder, name: str) -> Releases:
    """Return the version store for a named forecast model in the output folder."""
    if name in FORECASTERS:
        raise ValueError(f"{name!r} is the name of a built-in model.")
    return Releases(output / "forecasters" / name)


def _load_stored_trees(output: Folder, name: str) -> StoredTrees:
    version = get_forecaster_versions(output, name).current()
    if not StoredTrees.is_in(version):
        raise ValueError(
            f"The stored model {name!r} is neither a forest nor boosted trees."
        )
    return StoredTrees.load(version)


def _run_custom_forecast(
    regressor: Estimator,
    store: Releases,
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup,
) -> DataFrame:
    forecaster = Forecaster.fit(regressor, monthly, keys, setup)
    store.commit(forecaster.save)
    return forecaster.forecast(monthly, keys, setup)


def main_product_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model: str | Estimator = "linear",
    name: str = "own",
    setup: ForecastSetup = ForecastSetup(),
) -> DataFrame:
    """Forecast the premium income of each main product, overall and per zone.

    These totals include products that are too small or too new to forecast individually.
    ``model`` is 'linear', 'seasonal', 'forest', 'boosted' or the name of a saved model. It can
    also be any MLlib regressor or pipeline, which is fitted and saved as ``name``.
    """
    output = resolve_output_folder(spark, output_dir)
    if isinstance(model, Estimator):
        forecast_fn = partial(
            _run_custom_forecast, model, get_forecaster_versions(output, name)
        )
    elif model in FORECASTERS:
        forecast_fn = FORECASTERS[model]
    elif versions := get_forecaster_versions(output, model).versions():
        model_class = StoredTrees if StoredTrees.is_in(versions[-1]) else Forecaster
        forecast_fn = model_class.load(versions[-1]).forecast
    else:
        raise ValueError(
            f"Unknown model {model!r}; choose a stored one or {tuple(FORECASTERS)}."
        )
    monthly = materialize(zone_premium_levels(spark, source_dir, cut_off=setup.cut_off))
    forecast_df = forecast_fn(monthly, ZONE_SERIES_KEY, setup)
    return _publish_forecast(
        forecast_df, monthly, setup, output, "main_product_forecast", ZONE_SERIES_KEY
    )


def forecast_comparison(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
    grid: Sequence[ForestSetting] = trees.FOREST_GRID,
    setting: BoostedSetting = BoostedSetting(),
) -> DataFrame:
    """Compare the linear, forest and boosted forecasts and select the best model per series."""
    inputs = (
        _materialize_monthly_series(spark, source_dir, zone, setup),
        SERIES_KEY,
        setup,
    )
    linear_df, forest_result, boosted_result = run_in_parallel(
        spark,
        [
            partial(linear.regression_forecast, *inputs),
            partial(trees.forest_forecast, *inputs, grid),
            partial(trees.boosted_forecast, *inputs, setting),
        ],
    )
    forecasts = {
        "linear": linear_df,
        "forest": forest_result.table,
        "boosted": boosted_result.table,
    }
    output = resolve_output_folder(spark, output_dir)
    scores_df = publish_table(
        recursion.compare(forecasts, SERIES_KEY), output / "forecast_comparison"
    )
    settings = {
        "linear": {"intercept": True, "features": setup.feature_names},
        "forest": _get_selected_params(forest_result),
        "boosted": _get_selected_params(boosted_result),
    }
    publish_report(output, "forecast_comparison", scores=scores_df, settings=settings)
    return scores_df


def forecast_horizon_errors(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
    forest: ForestSetting = ForestSetting(max_depth=None),
    stored_model: str | None = None,
) -> DataFrame:
    """Backtest a tree model from each test month to measure error by forecast horizon.

    Test scores are one step ahead, whereas a recursive forecast builds on its own predictions.
    One ``forest`` fitted on the training period, or a ``stored_model``, forecasts the full horizon
    from each later month. The report lists scores by months ahead, overall and per series.
    """
    output = resolve_output_folder(spark, output_dir)
    monthly = _materialize_monthly_series(spark, source_dir, zone, setup)
    if stored_model:
        model = _load_stored_trees(output, stored_model)
    else:
        pools = SeriesPools(
            series.build_model_rows(monthly, SERIES_KEY, setup), SERIES_KEY, setup
        )
        model = StoredTrees.fit(pools, forest, setup.feature_names)
    backtest_df = publish_table(
        model.replay(monthly, SERIES_KEY, setup), output / "forecast_horizon_errors"
    )
    publish_report(
        output,
        "forecast_horizon_errors",
        overall=regression_scores(backtest_df, ["months_ahead"]),
        scores=regression_scores(backtest_df, [*SERIES_KEY, "months_ahead"]),
        skipped=series.get_skipped_series(monthly, SERIES_KEY, setup),
    )
    return backtest_df


def forecast_grid_search(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zone: str | None = None,
    setup: ForecastSetup = ForecastSetup(),
    grid: SearchGrid = SearchGrid(),
    folds: int = 5,
    time_ordered: bool = False,
) -> DataFrame:
    """Grid-search linear, forest and boosted hyperparameters on each main product's premium.

    Each cross-validation fold holds out one block of training months and trains on the rest or, if
    ``time_ordered``, on earlier months only. The report lists the best hyperparameters per series.
    """
    zone_levels_df = zone_premium_levels(
        spark, source_dir, zone=zone, cut_off=setup.cut_off
    )
    keys = ["main_product_code"]
    output = resolve_output_folder(spark, output_dir)
    monthly = materialize(
        zone_levels_df.filter("zone_level = 'all'").drop("zone_level", "zone_name")
    )
    scores_df = search.grid_scores(
        monthly, keys, setup, grid, folds, time_ordered=time_ordered
    )
    published_df = publish_table(scores_df, output / "forecast_grid_search")
    publish_report(
        output,
        "forecast_grid_search",
        best=published_df.filter("best").drop("best"),
        skipped=series.get_skipped_series(monthly, keys, setup),
    )
    score_columns = "cv_mse", "best", "train_rmse", "test_rmse"
    return published_df.select(*keys, *search.SETTING_COLUMNS, *score_columns)


def premium_plan(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "premium_plan",
    zone: str | None = None,
    setup: PlanSetup = PlanSetup(),
    settings: Mapping[str, Mapping[str, Any]] | None = None,
    own_models: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Forecast next year's premium per main product and zone with the best backtested model.

    Returns the forecasts for all models and years; the selected forecasts for the plan year are
    published as ``table``. ``settings`` overrides the parameters of 'linear', 'forest' or
    'boosted'. ``own_models`` adds MLlib regressors as candidates, saved as ``<name>_<year>``.
    """
    output = resolve_output_folder(spark, output_dir)
    candidates = _build_plan_candidates(output, settings or {}, own_models or {})
    monthly = materialize(
        zone_premium_levels(spark, source_dir, zone=zone, cut_off=setup.start)
    )
    comparison_df = materialize(
        planning.compare_candidates(monthly, ZONE_SERIES_KEY, candidates, setup)
    )
    plan_df = comparison_df.filter(
        f"chosen AND premium_month >= {literal(setup.start)}"
    )
    NamedTables(output / table, table).publish(
        {table: plan_df.drop("actual", "chosen")}
    )
    publish_report(
        output,
        "premium_plan",
        scores=comparison_df.select(
            *ZONE_SERIES_KEY, "model", "backtest_rmse", "chosen"
        ).distinct(),
        skipped=planning.get_unplanned_series(monthly, ZONE_SERIES_KEY, setup),
    )
    return comparison_df


def _build_plan_candidates(
    output: Folder,
    settings: Mapping[str, Mapping[str, Any]],
    own_models: Mapping[str, Estimator],
) -> dict[str, planning.Candidate]:
    if unsupported_models := set(settings) - {"linear", "forest", "boosted"}:
        raise ValueError(f"There are no settings for {sorted(unsupported_models)}.")
    if conflicting_names := set(own_models) & set(FORECASTERS):
        raise ValueError(f"{sorted(conflicting_names)} are names of built-in models.")
    forest_params = ForestSetting(**{"max_depth": None, **settings.get("forest", {})})
    boosted_params = BoostedSetting(**settings.get("boosted", {}))

    def run_custom_model(
        name: str, monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
    ) -> DataFrame:
        store = get_forecaster_versions(output, f"{name}_{setup.split_year}")
        return _run_custom_forecast(own_models[name], store, monthly, keys, setup)

    return {
        "forest": lambda *args: trees.tree_forecast(*args, forest_params).table,
        "boosted": lambda *args: trees.tree_forecast(*args, boosted_params).table,
        "linear": partial(linear.regression_forecast, **settings.get("linear", {})),
        "seasonal": seasonal.seasonal_forecast,
        **{name: partial(run_custom_model, name) for name in own_models},
    }
