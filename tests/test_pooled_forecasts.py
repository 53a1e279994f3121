"""Tests for pooled tree forecasts, their cross-validation, and the annual premium plan."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression

from coverlens.forecast import folds, linear, planning, search, trees
from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.planning import PlanSetup
from coverlens.forecast.pools import SeriesPools
from coverlens.forecast.search import SearchGrid
from coverlens.forecast.series import ForecastSetup, build_model_rows
from coverlens.operators.regression_trees import TreeLimits, grow_trees, sum_predictions
from coverlens.plans import forecasting
from coverlens.plans.reporting import read_report
from coverlens.sales.overview import ZONE_SERIES_KEY
from tests import by_hand
from tests.support import rows, run_reference_sql, write_source
from tests.test_forecast import KEYS, group_by_series, make_monthly_series_df

DEEP_FOREST = ForestSetting(trees=8, max_depth=None)


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(size=(120, 2)), rng.integers(3, size=120), np.ones(120)]
    )
    return x, np.sin(2 * x[:, 0]) + x[:, 2] + rng.normal(0, 0.3, 120)


def make_random_walks_df(spark, num_series, months=60, transform=lambda values: values):
    values = transform(
        100 + np.random.default_rng(1).normal(size=(num_series, months)).cumsum(axis=1)
    )
    return make_monthly_series_df(
        spark, **{f"s{i:02d}": row for i, row in enumerate(values)}
    )


@pytest.mark.parametrize(
    "limits",
    [TreeLimits(), TreeLimits(3), TreeLimits(6, 9, 1), TreeLimits(np.inf, 2, 4)],
)
def test_trees_match_exhaustive_split_search(sample, limits):
    x, y = sample
    bootstrap_indices = np.random.default_rng(1).integers(len(y), size=(3, len(y)))
    batch = grow_trees(x, y, bootstrap_indices, np.ones((3, 4)), limits)
    single_trees = [
        grow_trees(x, y, idx[None], np.ones((1, 4)), limits)
        for idx in bootstrap_indices
    ]
    assert sum_predictions(batch, x) == pytest.approx(
        sum(sum_predictions(t, x) for t in single_trees)
    )
    for idx, tree in zip(bootstrap_indices, single_trees, strict=True):
        expected = by_hand.fit_predict_regression_tree(x[idx], y[idx], *limits)
        assert sum_predictions(tree, x[idx]) == pytest.approx(expected, abs=1e-7)


def test_unbounded_tree_grows_past_depth_30_and_stops_at_identical_features():
    x = np.append(np.arange(200.0), 199)[:, None]
    y = np.arange(201.0) % 2
    tree = grow_trees(x, y, np.arange(201)[None], np.ones((1, 1)), TreeLimits())
    assert sum_predictions(tree, x) == pytest.approx([*y[:199], 0.5, 0.5])
    assert sum_predictions(tree, x, TreeLimits(100)) != pytest.approx(
        sum_predictions(tree, x)
    )


def test_bootstrap_samples_are_full_size_and_pruning_matches_refitting(sample):
    x, y = sample
    forest = list(DEEP_FOREST.fit(x, y))
    assert {num_rows for batch in forest for num_rows in batch.rows[: batch.count]} == {
        len(y)
    }
    for pruned in ForestSetting(8, 3), ForestSetting(8, None, min_split_rows=5):
        assert pruned.predict(forest, x + 0.1) == pytest.approx(
            pruned.predict(pruned.fit(x, y), x + 0.1)
        )


def test_boosting_fits_each_tree_to_residuals(sample):
    (x, y), setting, expected = sample, BoostedSetting(3, 2, 0.5, row_share=1.0), 0
    for _ in range(3):
        expected += 0.5 * by_hand.fit_predict_regression_tree(x, y - expected, 2, 2, 1)
    assert setting.predict(setting.fit(x, y), x) == pytest.approx(expected, abs=1e-7)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pools_are_bounded_cover_all_rows_and_are_independent(spark):
    setup = ForecastSetup(lag_count=3, series_per_pool=4)
    pools = SeriesPools(
        build_model_rows(make_random_walks_df(spark, 10), KEYS, setup), KEYS, setup
    )
    pool_sizes = rows(pools.rows.where("trains").groupBy("pool").count())
    assert pool_sizes == [(0, 4 * 45), (1, 3 * 45), (2, 3 * 45)]
    first_pool_df = pools.forecast(DEEP_FOREST, setup.feature_names).where(
        "name < 's04'"
    )
    isolated_df = trees.tree_forecast(
        make_random_walks_df(spark, 4).repartition(3), KEYS, setup, DEEP_FOREST
    ).table
    assert [row[-1] for row in rows(first_pool_df)] == pytest.approx(
        [row[-1] for row in rows(isolated_df)]
    )


def test_predictions_are_fed_back_as_lags(spark):
    cycle = [10, 50, 20, 90, 20, 50, 10]
    setup = ForecastSetup(lag_count=7, split_year=2023, horizon=14, features="lags")
    forecast_df = trees.tree_forecast(
        make_monthly_series_df(spark, a=cycle * 30), KEYS, setup, DEEP_FOREST
    ).table
    assert [
        row[-1] for row in rows(forecast_df.where("phase = 'future'"))
    ] == pytest.approx(cycle * 2)


def test_held_out_months_do_not_leak_into_fold_training(spark):
    setup = ForecastSetup(lag_count=2)

    def predict_last_fold(transform):
        features_df = build_model_rows(
            make_random_walks_df(spark, 3, 60, transform), KEYS, setup
        )
        folds_df = folds.assign_rolling_origin_folds(features_df, setup, 3)
        held_out_df = (
            SeriesPools(folds_df, KEYS, setup, 3)
            .predictions([DEEP_FOREST])
            .where("fold = 3")
        )
        predictions = rows(
            held_out_df, "premium_month", "name", "slope", "scale", "predicted"
        )
        assert (predictions[0][0], predictions[-1][0]) == (
            date(2021, 3, 1),
            date(2021, 12, 1),
        )
        return predictions[:3]

    from_origin_mask = np.arange(60) >= 38
    assert predict_last_fold(lambda v: v) == predict_last_fold(
        lambda v: v + 500 * from_origin_mask
    )


@pytest.mark.parametrize("time_ordered", [False, True])
def test_linear_scores_match_reference_cross_validation(spark, time_ordered):
    setup = ForecastSetup(lag_count=2, features="lags")
    df = make_random_walks_df(spark, 1, 61)
    grid = SearchGrid(
        forests=[DEEP_FOREST], boosted=[BoostedSetting(2), BoostedSetting(3)]
    )
    scores = search.grid_scores(
        df, KEYS, setup, grid, time_ordered=time_ordered
    ).toPandas()
    y = np.array([float(row[2]) for row in rows(df)])
    x, y = np.column_stack([np.arange(2, 61), y[1:-1], y[:-2], np.ones(59)]), y[2:]
    test_folds = np.array_split(np.arange(17 if time_ordered else 0, 47), 5)
    for intercept, features in (True, x), (False, x[:, :3]):

        def compute_mse(train, test, features=features):
            coefficients = np.linalg.lstsq(features[train], y[train])[0]
            return np.mean((features[test] @ coefficients - y[test]) ** 2)

        train_folds = (
            np.setdiff1d(np.arange(idx[0] if time_ordered else 47), idx)
            for idx in test_folds
        )
        (actual,) = scores[scores.intercept == intercept].itertuples()
        assert actual.cv_mse == pytest.approx(
            np.mean(list(map(compute_mse, train_folds, test_folds)))
        )
        assert actual.test_rmse**2 == pytest.approx(
            compute_mse(np.arange(47), np.arange(47, 59))
        )
    assert list(scores.cv_mse[scores.best]) == [scores.cv_mse.min()]
    assert sorted(scores.trees.dropna()) == [2, 3, 8]


def test_full_grid_has_19_settings_and_unbounded_depth_minimizes_train_rmse(
    spark, tiny, folder
):
    scores = forecasting.forecast_grid_search(spark, tiny, folder.path).toPandas()
    by_product = scores.groupby("main_product_code")
    assert set(by_product.size()) == {19} and set(by_product.best.sum()) == {1}
    assert not scores.duplicated(["main_product_code", *search.SETTING_COLUMNS]).any()
    assert scores[scores.model == "boosted"].iloc[:, 2:7].isna().all(axis=None)
    min_rmse_idx = (
        scores[scores.model == "forest"]
        .groupby("main_product_code")
        .train_rmse.idxmin()
    )
    assert scores.max_depth[min_rmse_idx].isna().all()
    best_df = read_report(folder, "forecast_grid_search", "best")
    assert (
        best_df.where("train_r2 IS NOT NULL AND test_rmse > 0").count()
        == by_product.ngroups
    )


def test_plan_uses_latest_contiguous_months_without_leaking_forecast_year(spark):
    setup = PlanSetup(lag_count=2)
    walk = 100 + np.random.default_rng(0).normal(size=60).cumsum()
    models = {
        "linear": linear.regression_forecast,
        "forest": lambda *args: trees.tree_forecast(*args, DEEP_FOREST).table,
    }

    def make_input_df(last_year_offset):
        values = [*walk[:48], *(walk[48:] + last_year_offset)]
        return make_monthly_series_df(
            spark, a=values, b=[1, None, *values[12:]], c=values[13:], d=[*values, None]
        )

    base_df, shifted_df = (
        planning.compare_candidates(make_input_df(n), KEYS, models, setup)
        for n in (0, 900)
    )
    is_backtest = "premium_month < DATE '2023-01-01'"
    columns = "name", "model", "premium_month", "predicted"
    assert rows(base_df.where(is_backtest), *columns) == rows(
        shifted_df.where(is_backtest), *columns
    )
    assert rows(base_df.groupBy("name").count()) == [("a", 2 * 36), ("b", 2 * 24)]
    skipped_df = planning.get_unplanned_series(make_input_df(0), KEYS, setup)
    assert rows(skipped_df, "name", "run_months") == [("c", 47), ("d", 0)]


def test_plan_publishes_best_forecast_per_series_as_named_table(spark, tiny, folder):
    candidates = forecasting.premium_plan(
        spark,
        tiny,
        folder.path,
        setup=PlanSetup(backtest_years=1),
        settings={"forest": {"trees": 10}, "boosted": {"trees": 10}},
        own_models={"ridge": LinearRegression(regParam=0.1)},
    ).toPandas()
    history = group_by_series(
        run_reference_sql("zone_premium_levels", tiny), ZONE_SERIES_KEY
    )
    assert set(candidates.model) == {"linear", "seasonal", "forest", "boosted", "ridge"}
    for key, group in candidates.sort_values("premium_month").groupby(
        list(ZONE_SERIES_KEY)
    ):
        rmse = ((pd.to_numeric(group.actual) - group.predicted) ** 2).groupby(
            group.model
        ).mean() ** 0.5
        assert list(group.backtest_rmse) == pytest.approx(list(rmse[group.model]))
        assert set(group.model[group.chosen]) == {rmse.round(2).idxmin()}
        if key == ("G007", "all", "all"):
            months = list(history[key].premium_month)
            premiums = list(history[key].premium)
            expected = by_hand.predict_lag_regression(
                months, premiums, len(months), horizon=12
            )[-12:]
            assert list(group.predicted[group.model == "linear"])[
                -12:
            ] == pytest.approx(expected)
    planned = candidates[candidates.chosen & candidates.actual.isna()]
    assert rows(spark.table("premium_plan"), "predicted") == sorted(
        zip(planned.predicted)
    )
    assert (
        read_report(folder, "premium_plan", "skipped").count()
        == len(history) - len(planned) / 12
    )


def test_custom_pipeline_forecasts_and_reloads(spark, tiny, folder):
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    pipeline = Pipeline(
        stages=[scaler, LinearRegression(featuresCol="scaled", regParam=0.01)]
    )

    def forecast(model, **overrides):
        options = {"model": model, "setup": ForecastSetup(horizon=2, **overrides)}
        return rows(
            forecasting.main_product_forecast(spark, tiny, folder.path, **options)
        )

    expected = forecast(pipeline)
    assert forecast("own") == [pytest.approx(row) for row in expected]
    scores_df = read_report(folder, "main_product_forecast", "scores").where(
        "phase = 'train'"
    )
    assert scores_df.selectExpr("avg(r2)").first()[0] > 0.6
    with pytest.raises(ValueError, match="lag12"):
        forecast("own", lag_count=3)


@pytest.mark.parametrize(
    "job", [forecasting.premium_plan, forecasting.forecast_grid_search]
)
def test_plan_and_grid_search_return_no_rows_for_empty_source(spark, tmp_path, job):
    assert job(spark, write_source(tmp_path)).collect() == []
