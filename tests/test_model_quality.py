"""Model quality thresholds with default settings, checked on the larger sample datasets."""

import pytest

from coverlens.operators.metrics import BINARY_SCORES
from coverlens.plans import forecasting, modelling
from coverlens.plans.reporting import read_report
from coverlens.sales.monthly import SERIES_KEY
from coverlens.sources.storage import Folder
from tests.support import roc_auc, rows, run_reference_sql


@pytest.fixture(scope="module")
def output(spark, medium, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("quality")))
    modelling.churn_boosted(spark, medium, folder.path)
    return folder


def test_boosted_model_meets_auc_and_f1_thresholds(output):
    auc = read_report(output, "churn_boosted", "roc_auc")
    confusion_df = read_report(output, "churn_boosted", "confusion").where(
        "split = 'test'"
    )
    assert auc["test"] > 0.8 and 0.55 < auc["active_test"] < auc["test"]
    assert confusion_df.selectExpr(BINARY_SCORES["f1"]).first()[0] >= 0.6


def test_top_five_features_meet_auc_threshold(spark, medium, output):
    reduced_df = modelling.select_top_features(
        spark, medium, output.path, stored_model="churn_boosted"
    )
    test_pdf = reduced_df.where("split = 'test'").toPandas()
    assert roc_auc(test_pdf.label, test_pdf.p_reduced) > 0.7


def test_tree_rules_reach_80_percent_training_accuracy(spark, medium):
    train_df = modelling.churn_tree_rules(spark, medium).where("split = 'train'")
    assert train_df.selectExpr("avg(int(label = int(p_churn > 0.5)))").first()[0] >= 0.8


def test_out_of_time_backtest_meets_auc_threshold(spark, medium):
    scores_df = modelling.churn_backtest_scores(spark, medium)
    assert scores_df.count() > 2000 and scores_df.first().auc >= 0.62


def test_forecasts_beat_training_mean_baseline(spark, small):
    scores_df = forecasting.forecast_comparison(spark, small).where("phase = 'test'")
    months = (
        run_reference_sql("lag_features", small).to_pandas().astype({"premium": float})
    )
    months = months.merge(
        scores_df.select(*SERIES_KEY).distinct().toPandas()
    ).set_index(list(SERIES_KEY))
    train_means = (
        months[months.split == "train"].premium.groupby(list(SERIES_KEY)).mean()
    )
    baseline_mse = ((months[months.split == "test"].premium - train_means) ** 2).mean()
    model_mse = dict(
        rows(
            scores_df.selectExpr("model", "pow(rmse, 2) AS mse").groupBy("model").avg()
        )
    )
    assert (
        len(train_means) >= 20
        and max(model_mse["forest"], model_mse["boosted"]) < baseline_mse
    )
