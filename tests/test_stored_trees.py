"""Tests that tree models stored as a table match single-task forecasts and can be reused without refitting."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from coverlens.forecast import pools, trees
from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.pools import SeriesPools
from coverlens.forecast.series import ForecastSetup, build_model_rows
from coverlens.forecast.stored_trees import StoredTrees
from coverlens.operators.regression_trees import (
    TreeLimits,
    Trees,
    grow_trees,
    sum_predictions,
)
from coverlens.plans import forecasting
from coverlens.plans.reporting import read_report
from tests.support import rows, write_source
from tests.test_forecast import KEYS, make_monthly_series_df

SETUP = ForecastSetup(lag_count=3, horizon=2, series_per_pool=2)
TWO_GROVE_FOREST = ForestSetting(trees=60, max_depth=None)


def make_random_walks_df(spark, series_names, raised_from=60):
    values = 100 + np.random.default_rng(1).normal(size=(len(series_names), 60)).cumsum(
        axis=1
    )
    values[:, raised_from:] += 500
    return make_monthly_series_df(spark, **dict(zip(series_names, values, strict=True)))


def assert_same_forecast(actual, expected):
    actual, expected = rows(actual), rows(expected)
    assert actual and [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])


@pytest.fixture(scope="module")
def two_pools(spark):
    return SeriesPools(
        build_model_rows(make_random_walks_df(spark, "abc"), KEYS, SETUP), KEYS, SETUP
    )


@pytest.fixture(scope="module")
def forest(two_pools):
    return StoredTrees.fit(two_pools, TWO_GROVE_FOREST, ["month_no", "lag1", "lag3"])


@pytest.mark.parametrize("count", [1, 200])
def test_tree_serialization_round_trip_preserves_predictions(count):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(count, 3))
    y = rng.normal(size=count)
    fitted = grow_trees(
        x, y, rng.integers(count, size=(1, count)), np.ones((1, 3)), TreeLimits()
    )
    reloaded = Trees.unpacked(fitted.count, fitted.packed())
    for limits in TreeLimits(), TreeLimits(3, 20):
        assert (
            sum_predictions(reloaded, x, limits) == sum_predictions(fitted, x, limits)
        ).all()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("setting", [TWO_GROVE_FOREST, BoostedSetting(trees=5)])
def test_model_exceeding_task_node_limit_matches_single_task_forecast(
    spark, monkeypatch, setting
):
    series_df = make_random_walks_df(spark, "abc").replace("c", None, "name")
    single_task_df = trees.tree_forecast(series_df, KEYS, SETUP, setting).table
    monkeypatch.setattr(pools, "NODES_PER_TASK", 100)
    monkeypatch.delattr(SeriesPools, "forecast")
    assert_same_forecast(
        trees.tree_forecast(series_df, KEYS, SETUP, setting).table, single_task_df
    )


def test_reloaded_forest_preserves_pools_and_forecasts_unseen_series(
    spark, folder, two_pools, forest
):
    assert rows(forest.trees.groupBy("pool").sum("roots")) == [(0, 60), (1, 60)]
    forest.save(folder)
    actual_df = StoredTrees.load(folder).forecast(
        make_random_walks_df(spark, "abcA"), KEYS, SETUP
    )
    expected_df = two_pools.forecast(TWO_GROVE_FOREST, forest.features)
    assert_same_forecast(actual_df.filter("name != 'A'"), expected_df)
    assert (
        actual_df.filter("name = 'A' AND abs(predicted - 100) < 50").count() == 57 + 2
    )
    with pytest.raises(ValueError, match="lag3"):
        forest.forecast(
            make_random_walks_df(spark, "a"), KEYS, replace(SETUP, lag_count=2)
        )


def test_backtest_matches_point_in_time_forecast_without_leakage(spark, forest):
    as_of_df = forest.forecast(
        make_random_walks_df(spark, "abc"),
        KEYS,
        replace(SETUP, cut_off=date(2022, 7, 1)),
    )
    backtest_df = forest.replay(
        make_random_walks_df(spark, "abc", raised_from=54), KEYS, SETUP
    )
    june_origin_df = backtest_df.filter("origin_month = '2022-06-01'")
    output_cols = ("premium_month", "predicted")
    assert_same_forecast(
        june_origin_df.filter("actual > 500").select(*KEYS, *output_cols),
        as_of_df.filter("phase = 'future'").select(*KEYS, *output_cols),
    )
    assert rows(backtest_df.groupBy("months_ahead").count()) == [
        (1, 3 * 12),
        (2, 3 * 11),
    ]


def test_later_jobs_reuse_saved_forest_without_refitting(
    spark, tiny, folder, monkeypatch
):
    setup = ForecastSetup(lag_count=2, horizon=2)
    job_args = (spark, tiny, folder.path)
    forecast_df = forecasting.premium_forecast_forest(
        *job_args, setup=setup, grid=[ForestSetting(5, None)], name="spring"
    )
    expected = rows(forecast_df)
    reuse_kwargs = {"setup": setup, "stored_model": "spring"}
    monkeypatch.delattr(SeriesPools, "__init__")
    assert (
        rows(forecasting.premium_forecast_forest(*job_args, **reuse_kwargs)) == expected
    )

    backtest_df = forecasting.forecast_horizon_errors(*job_args, **reuse_kwargs)
    one_step_df = backtest_df.filter("months_ahead = 1").drop(
        "origin_month", "months_ahead"
    )
    assert rows(one_step_df) == [
        (*row[:3], *row[4:6]) for row in expected if row[3] == "test"
    ]
    assert (
        read_report(folder, "forecast_horizon_errors", "overall")
        .filter("rmse > 0")
        .count()
        == 2
    )


def test_backtest_is_empty_for_empty_input(spark, tmp_path):
    source = write_source(tmp_path)
    setup = ForecastSetup(horizon=1)
    assert (
        forecasting.forecast_horizon_errors(spark, source, setup=setup).collect() == []
    )
