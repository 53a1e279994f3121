from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from coverlens.forecast import diagnostics, likelihood, linear, seasonal, series, trees
from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.series import ForecastSetup
from coverlens.plans import forecasting
from coverlens.plans.reporting import read_report
from coverlens.sales.monthly import SERIES_KEY
from coverlens.sales.overview import ZONE_SERIES_KEY
from tests import by_hand
from tests.support import make_df, rows, run_reference_sql, write_source

KEYS = ["name"]
FAST_BOOSTING = BoostedSetting(trees=4, max_depth=4, learning_rate=0.3)
FAST_FORESTS = (
    ForestSetting(trees=5, max_depth=1),
    ForestSetting(trees=5, max_depth=4),
)


def make_monthly_series_df(spark, end="2022-12-01", **premiums):
    """Build monthly series that all end in the same month. A None value omits that month's row."""
    records = [
        (name, month.date(), f"{premium:.2f}")
        for name, values in premiums.items()
        for month, premium in zip(
            pd.date_range(end=end, periods=len(values), freq="MS"), values, strict=True
        )
        if premium is not None
    ]
    return make_df(
        spark, "name string, premium_month date, premium decimal(28,2)", records
    )


def group_by_series(table, keys=SERIES_KEY, order="premium_month"):
    return dict(list(table.to_pandas().sort_values(order).groupby(list(keys))))


@pytest.fixture(scope="module")
def given(small):
    """Return the sample ledger's series. Many are short, have gaps or have long constant runs."""
    return group_by_series(run_reference_sql("monthly_premium", small))


def generate_seasonal_series(rng, months, ar, seasonal_ar):
    w = np.zeros(months + 200)
    y = np.zeros(months + 200)
    for t in range(13, len(w)):
        w[t] = (
            ar * w[t - 1]
            + seasonal_ar * (w[t - 12] - ar * w[t - 13])
            + rng.normal(0, 10)
        )
        y[t] = w[t] + y[t - 1] + y[t - 12] - y[t - 13]
    return y[200:]


def test_lags_use_calendar_months_and_differences_use_previous_row(spark):
    features_df = series.with_features(
        make_monthly_series_df(spark, a=[10, 20, None, 50], b=[-1]), KEYS
    )
    assert rows(
        features_df, "name", "time_index", "lag1", "lag2", "difference", "split"
    ) == [
        ("a", 0, None, None, None, None),
        ("a", 1, 10, None, 10, None),
        ("a", 2, None, 20, 30, None),
        ("b", 0, None, None, None, None),
    ]
    assert rows(features_df.where("name = 'b'"), "log_premium") == [(None,)]


@pytest.mark.parametrize(
    ("features", "names", "splits"),
    [
        (
            "calendar",
            ["quarter_no", "month_no", "year_no", "time_index"],
            ["train", "train", "test"],
        ),
        ("lags", ["time_index", "lag1"], [None, "train", "test"]),
    ],
)
def test_feature_set_determines_columns_and_splits(spark, features, names, splits):
    setup = ForecastSetup(lag_count=1, features=features)
    features_df = series.with_features(
        make_monthly_series_df(spark, a=[1, 2, 3]), KEYS, setup, date(2022, 12, 1)
    )
    assert features_df.columns[3:-3] == setup.feature_names == names
    assert [split for _, split in rows(features_df, "time_index", "split")] == splits


def test_incomplete_series_are_skipped_with_reason(spark):
    df = make_monthly_series_df(
        spark,
        whole=[1] * 48,
        short=[1] * 47,
        gappy=[1, None, *[1] * 48],
        ended=[*[1] * 60, None],
    )
    assert set(
        rows(series.filter_complete_series(df, KEYS, ForecastSetup()), "name")
    ) == {("whole",)}
    assert dict(
        rows(series.get_skipped_series(df, KEYS, ForecastSetup()), "name", "reason")
    ) == {
        "short": "starts late",
        "gappy": "has gaps",
        "ended": "ends early",
    }


@pytest.mark.parametrize("intercept", [True, False, None])
def test_regression_extrapolates_linear_and_constant_series(spark, intercept):
    df = make_monthly_series_df(
        spark, line=[5 + 2 * t for t in range(60)], flat=[0.1] * 60
    )
    setup = ForecastSetup(lag_count=3, horizon=14)
    forecast = linear.regression_forecast(df, KEYS, setup, intercept=intercept)
    future = rows(
        forecast.where("phase = 'future'"), "name", "premium_month", "predicted"
    )
    assert [row[2] for row in future] == pytest.approx(
        [0.1] * 14 + [5 + 2 * t for t in range(60, 74)]
    )
    assert (future[0][1], future[-1][1]) == (date(2023, 1, 1), date(2024, 2, 1))


def test_regression_is_numerically_stable_for_large_premiums(spark):
    premiums = [
        Decimal(f"{value:.2f}")
        for value in np.random.default_rng(0).normal(1e13, 1e12, 70)
    ]
    df = make_monthly_series_df(spark, a=premiums)
    months = [month for (month,) in rows(df, "premium_month")]
    predictions = rows(
        linear.regression_forecast(df, KEYS), "premium_month", "predicted"
    )
    expected = by_hand.predict_lag_regression(months, premiums, train_end=58)
    assert [predicted for _, predicted in predictions] == pytest.approx(
        expected, rel=1e-7
    )


def test_linear_forecasts_match_exact_reference(spark, small, given, folder):
    forecasts = group_by_series(
        forecasting.premium_forecast_linear(spark, small, folder.path).toArrow()
    )
    for key, forecast in forecasts.items():
        months = list(given[key].premium_month)
        premiums = list(given[key].premium)
        expected = by_hand.predict_lag_regression(
            months, premiums, train_end=len(months) - 12
        )
        assert list(forecast.predicted) == pytest.approx(expected, rel=1e-7, abs=1e-4)
        assert list(forecast.phase[-19:]) == ["train"] + ["test"] * 12 + ["future"] * 6
        assert list(forecast.actual) == premiums[12:] + [None] * 6
    skipped = rows(
        read_report(folder, "premium_forecast_linear", "skipped"), *SERIES_KEY
    )
    assert sorted([*skipped, *forecasts]) == sorted(given) and len(forecasts) > 20
    assert read_report(folder, "premium_forecast_linear", "scores").count() == 2 * len(
        forecasts
    )


def test_seasonal_coefficients_minimize_squared_error(spark, small, given):
    forecasts = group_by_series(
        forecasting.premium_forecast_seasonal(spark, small).toArrow()
    )
    grid = np.linspace(-1, 1, 101)
    for key, forecast in forecasts.items():
        ar = forecast.ar.iloc[0]
        seasonal_ar = forecast.seasonal_ar.iloc[0]
        values = [float(premium) for premium in given[key].premium[:-12]]
        w = by_hand.apply_regular_and_seasonal_differencing(given[key].premium[:-12])
        sse = (by_hand.seasonal_residuals(w, ar, seasonal_ar) ** 2).sum()
        for ar_grid, seasonal_grid in [
            (grid, grid),
            (ar + grid / 1e3, seasonal_ar + grid / 1e3),
        ]:
            candidates = (
                ar_grid.clip(-1, 1)[:, None, None],
                seasonal_grid.clip(-1, 1)[:, None],
            )
            candidate_sse = (by_hand.seasonal_residuals(w, *candidates) ** 2).sum(
                axis=2
            )
            assert sse <= candidate_sse.min() * (1 + 1e-11) + 1e-9

        expected = list(
            np.array(values[26:]) - by_hand.seasonal_residuals(w, ar, seasonal_ar)
        )
        for _ in range(18):
            padded_diffs = by_hand.apply_regular_and_seasonal_differencing([*values, 0])
            values.append(
                -by_hand.seasonal_residuals(padded_diffs, ar, seasonal_ar)[-1]
            )
        assert list(forecast.predicted) == pytest.approx(
            expected + values[-18:], abs=1e-6
        )


def test_seasonal_fit_breaks_ties_by_smallest_coefficients(spark):
    halving = [2.0 ** (45 - t) for t in range(48)]
    df = make_monthly_series_df(spark, flat=[3] * 48, line=range(48), halving=halving)
    coefficients = (
        seasonal.seasonal_forecast(df, KEYS)
        .select("name", "ar", "seasonal_ar")
        .distinct()
    )
    assert rows(coefficients) == [
        ("flat", 0, 0),
        ("halving", pytest.approx(0, abs=1e-6), pytest.approx(2**-12, abs=1e-6)),
        ("line", 0, 0),
    ]


def test_seasonal_model_maximizes_exact_likelihood(spark):
    rng = np.random.default_rng(3)
    simulated = {
        "long": generate_seasonal_series(rng, 900, 0.5, -0.4).round(2),
        "short": generate_seasonal_series(rng, 48, -0.3, 0.5).round(2),
    }
    df = make_monthly_series_df(spark, flat=[7] * 48, **simulated)
    summaries = {
        row.name: row for row in likelihood.model_summaries(df, KEYS).collect()
    }
    for name, premiums in simulated.items():
        fit = summaries[name]
        w = by_hand.apply_regular_and_seasonal_differencing(premiums[:-12])
        params = np.array([fit.ar, fit.seasonal_ar, fit.sigma2])
        assert fit.log_likelihood == pytest.approx(
            by_hand.seasonal_log_likelihood(w, *params)
        )
        for step in [*np.eye(3), *-np.eye(3)]:
            assert (
                by_hand.seasonal_log_likelihood(w, *(params + step / 100))
                < fit.log_likelihood
            )
        assert (fit.observations, fit.aic) == (
            len(w),
            pytest.approx(6 - 2 * fit.log_likelihood),
        )

        residuals = by_hand.seasonal_residuals(w, fit.ar, fit.seasonal_ar)
        z = (residuals - residuals.mean()) / residuals.std()
        n = len(residuals)
        assert fit.ljung_box == pytest.approx(
            n * (n + 2) * (z[1:] @ z[:-1] / n) ** 2 / (n - 1)
        )
        assert (fit.skew, fit.kurtosis) == pytest.approx((np.mean(z**3), np.mean(z**4)))
        null_distribution = np.abs(np.log(rng.f(round(n / 3), round(n / 3), 100_000)))
        empirical_p = np.mean(null_distribution > abs(np.log(fit.variance_ratio)))
        assert fit.variance_ratio_p == pytest.approx(empirical_p, abs=0.01)

    fit = summaries["long"]
    assert (fit.ar, fit.seasonal_ar) == pytest.approx((0.5, -0.4), abs=0.08)
    assert fit.ar_error == pytest.approx(
        np.sqrt((1 - 0.5**2) / fit.observations), rel=0.1
    )
    assert fit.seasonal_ar_error == pytest.approx(
        np.sqrt((1 - 0.4**2) / fit.observations), rel=0.1
    )
    assert fit.ar_p < 1e-6 and min(fit.ljung_box_p, fit.jarque_bera_p) > 0.01
    assert 0.7 < fit.variance_ratio < 1.4 and fit.variance_ratio_p > 0.01
    assert set(summaries["flat"][3:]) == {None, "no noise"}


def test_model_summary_uses_longest_run_or_reports_skip_reason(spark):
    run = (
        generate_seasonal_series(np.random.default_rng(4), 50, 0.3, 0.2)
        .round(2)
        .tolist()
    )
    df = make_monthly_series_df(
        spark,
        whole=[*run, *[1] * 12],
        broken=[9, None, *run, None, 5, *[None] * 20],
        short=run[:41],
        new=[1, 2],
    )
    summaries = likelihood.model_summaries(df, KEYS)
    broken, new, short, whole = rows(summaries, "name", "months", "reason", "ar", "aic")
    assert broken[1:] == whole[1:] and whole[1:3] == (50, None)
    assert (new[1:], short[1:]) == (
        (0, "too short", None, None),
        (29, "too short", None, None),
    )


def test_unit_root_results_include_undefined_transforms(spark):
    df = make_monthly_series_df(spark, negative=[*range(30), -1], single=[5])
    results = diagnostics.unit_root_tests(
        series.apply_transforms(df, KEYS), ["name", "transform"]
    )
    assert [row[2] for row in rows(results)] == [30, 0, 31, 0, 1, 1]


def test_main_product_report_includes_all_five_diagnostics(spark, tiny):
    reference = group_by_series(
        run_reference_sql("zone_premium_levels", tiny), ZONE_SERIES_KEY
    )
    report = forecasting.main_product_diagnostics(spark, tiny).toPandas()
    assert not report.duplicated(list(report.columns[:-1])).any()
    assert report.diagnostic.nunique() == 5
    screens = report.query("diagnostic == 'stationarity_screen'").groupby(
        list(ZONE_SERIES_KEY)
    )
    assert screens.size().to_dict() == dict.fromkeys(reference, 4)
    product_report = report.query(
        "main_product_code == 'G007' and zone_name == 'all'"
    ).sort_values("lag_no")
    premiums = reference["G007", "all", "all"].premium
    values = product_report.groupby("measure").value.agg(list)
    assert values["pacf"] == pytest.approx(by_hand.partial_autocorrelations(premiums))
    assert values["statistic"] == pytest.approx([by_hand.dickey_fuller(premiums)[1]])
    zone_report = forecasting.main_product_diagnostics(spark, tiny, zone_name="M1/1")
    assert zone_report.count() == (report.zone_name == "M1/1").sum() > 0


def test_unit_root_results_match_exact_reference(spark, small, given):
    results = rows(forecasting.stationarity_screen(spark, small))
    assert len(results) == len(given)
    for *key, months, used_lags, statistic, p_value in results:
        premiums = given[tuple(key)].premium
        expected = by_hand.dickey_fuller(premiums) or (None, None)
        assert (months, used_lags, statistic) == pytest.approx(
            (len(premiums), *expected), abs=1e-8
        )
        assert (p_value is None) == (statistic is None)


def test_unit_root_p_values_are_uniform_for_random_walks(spark):
    steps = np.random.default_rng(5).normal(0, 100, (600, 150))
    walks = {f"walk{i}": walk for i, walk in enumerate(steps.cumsum(axis=1))}
    results = diagnostics.unit_root_tests(
        make_monthly_series_df(spark, noise=steps[0], **walks), KEYS
    )
    p_values = dict(rows(results, "name", "p_value"))
    assert p_values.pop("noise") == 0
    quantiles = [0.05, 0.25, 0.5, 0.75, 0.95]
    assert np.quantile(list(p_values.values()), quantiles) == pytest.approx(
        quantiles, abs=0.06
    )


def test_stationarity_is_tested_separately_per_transform(spark, tiny):
    reference = group_by_series(run_reference_sql("monthly_premium", tiny))
    transforms = {
        "none": list,
        "difference": lambda premiums: list(np.diff(premiums)),
        "log": lambda premiums: [round(premium.ln() * 10**12) for premium in premiums],
    }
    results = rows(
        forecasting.stationarity_by_transform(spark, tiny).where("months >= 100")
    )
    assert {row[2] for row in results} == set(transforms)
    for *key, transform, _, used_lags, statistic, _ in results:
        expected = by_hand.dickey_fuller(
            transforms[transform](reference[tuple(key)].premium)
        )
        assert (used_lags, statistic) == pytest.approx(
            expected or (None, None), abs=1e-6
        )


def test_main_product_forecast_uses_zone_totals(spark, tiny):
    reference = group_by_series(
        run_reference_sql("zone_premium_levels", tiny), ZONE_SERIES_KEY
    )
    forecasts = group_by_series(
        forecasting.main_product_forecast(spark, tiny).toArrow(), ZONE_SERIES_KEY
    )
    assert ("G007", "all", "all") in forecasts
    for key, forecast in forecasts.items():
        months = list(reference[key].premium_month)
        premiums = list(reference[key].premium)
        expected = by_hand.predict_lag_regression(
            months, premiums, train_end=len(months) - 12
        )
        assert list(forecast.predicted) == pytest.approx(expected, rel=1e-7, abs=1e-4)


def test_partial_autocorrelations_solve_the_yule_walker_equations(spark, small, given):
    results = group_by_series(
        forecasting.partial_autocorrelation(spark, small).toArrow(), order="lag_no"
    )
    assert set(results) == {
        key for key, months in given.items() if months.premium.nunique() > 1
    }
    for key, lags in results.items():
        expected = by_hand.partial_autocorrelations(given[key].premium)
        assert list(lags.pacf) == pytest.approx(expected, abs=1e-9)


def test_decompose_recovers_known_seasonality_with_linear_trend(spark):
    seasonality = np.array([5, -3, 0, 2, -4, 1, 6, -7, 0, 3, -2, -1])
    df = make_monthly_series_df(
        spark, a=np.arange(48) * 2 - 20 + np.tile(seasonality, 4)
    )
    components = diagnostics.decompose(df, KEYS).toPandas().sort_values("premium_month")
    assert set(components.model) == {"additive"}
    assert list(components.seasonal) == pytest.approx(np.tile(seasonality, 4))
    assert list(components.residual.dropna()) == pytest.approx([0] * 36, abs=1e-9)


def test_boosted_forecast_does_not_leak_test_data_into_training(spark):
    walks = np.random.default_rng(1).normal(size=(6, 60)).cumsum(axis=1)
    perturbed_walks = np.where(np.arange(60) >= 48, 1000, walks)

    def get_train_predictions(values):
        df = make_monthly_series_df(
            spark, **{f"s{i}": row for i, row in enumerate(values)}
        )
        forecast = trees.boosted_forecast(df, KEYS, setting=FAST_BOOSTING).table
        return [row[-1] for row in rows(forecast.where("phase = 'train'"))]

    assert get_train_predictions(walks) == pytest.approx(
        get_train_predictions(perturbed_walks)
    )


def beats_mean_baseline(forecast):
    forecast["actual"] = forecast.actual.astype(float)
    means = (
        forecast[forecast.phase == "train"]
        .groupby(list(SERIES_KEY))
        .actual.mean()
        .rename("mean")
    )
    test = forecast[forecast.phase == "test"].join(means, on=list(SERIES_KEY))
    return ((test.actual - test.predicted) ** 2).sum() < (
        (test.actual - test["mean"]) ** 2
    ).sum()


def test_forest_is_tuned_and_selects_half_of_the_features(spark, small, folder):
    forecast = forecasting.premium_forecast_forest(
        spark, small, folder.path, grid=FAST_FORESTS
    )
    forecast = forecast.toPandas()
    (selected_features,) = set(forecast.kept_features)
    setting = read_report(folder, "premium_forecast_forest", "setting")
    assert (
        selected_features.split(",") == sorted(setting["features"])
        and len(setting["features"]) == 8
    )
    assert setting["max_depth"] == 4 and "lag1" in setting["features"]
    assert np.isfinite(forecast.predicted).all() and beats_mean_baseline(forecast)


def test_default_grid_selects_deep_forest_when_shallow_trees_underfit(spark):
    """Each value determines the next in a 48-month cycle, which a 32-leaf tree cannot fit."""
    cycle = np.random.default_rng(0).permutation(48)
    df = make_monthly_series_df(
        spark, **{f"s{i}": np.tile(np.roll(cycle, 12 * i), 8) for i in range(4)}
    )
    forest = trees.forest_forecast(
        df, KEYS, ForecastSetup(lag_count=1, features="lags")
    )
    assert len(trees.FOREST_GRID) == 8
    assert forest.setting.max_depth is None and forest.features == ["lag1"]


def test_boosted_forecast_supports_zone_filter_and_custom_horizon(spark, small):
    setup = ForecastSetup(lag_count=2, horizon=3, split_year=2021)
    forecast = forecasting.premium_forecast_boosted(
        spark, small, zone="noCAN", setup=setup, setting=FAST_BOOSTING
    ).toPandas()
    sizes = forecast.groupby(["product_code", "phase"]).size().unstack()
    assert set(forecast.zone_united) == {"noCAN"}
    assert set(sizes.future) == {3} and set(sizes.test) == {24}
    assert beats_mean_baseline(forecast)


def test_comparison_flags_model_with_lowest_test_rmse(spark, awkward, folder):
    scores = forecasting.forecast_comparison(
        spark, awkward, folder.path, grid=FAST_FORESTS[:1], setting=FAST_BOOSTING
    )
    for _, series_scores in scores.toPandas().groupby(list(SERIES_KEY)):
        test_scores = series_scores[series_scores.phase == "test"].sort_values(
            ["rmse", "model"]
        )
        assert len(series_scores) == 6 and set(test_scores.months) == {12}
        assert (
            list(series_scores[series_scores.best].model)
            == [test_scores.model.iloc[0]] * 2
        )
    assert (
        read_report(folder, "forecast_comparison", "settings")["boosted"]["trees"] == 4
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasting.forecast_comparison,
        forecasting.premium_forecast_seasonal,
        forecasting.seasonal_model_summary,
        forecasting.stationarity_screen,
    ],
)
def test_empty_source_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_source(tmp_path)).collect() == []
