"""End-to-end tests for the churn jobs, sharing one stored model."""

import shutil
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverlens.churn.features import (
    FEATURES,
    CONTRACT_KEY,
    ONE_HOT_CATEGORIES,
    Experiment,
    FeatureEncoding,
)
from coverlens.churn.learners import Boosted
from coverlens.operators.encoding import OneHotEncoder
from coverlens.plans import modelling, preparation
from coverlens.plans.reporting import read_report
from coverlens.sources.storage import Folder, read_table
from tests.support import connect_duckdb, roc_auc, rows, run_reference_sql

LEARNER = Boosted(trees=6)


@pytest.fixture(scope="module")
def cleaned(awkward):
    return (
        run_reference_sql("clean_contracts", awkward)
        .to_pandas()
        .set_index(CONTRACT_KEY)
        .sort_index()
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Folder(spark, str(tmp_path_factory.mktemp("churn")))


@pytest.fixture(scope="module")
def scores(spark, awkward, output):
    scores_df = modelling.churn_boosted(spark, awkward, output.path, learner=LEARNER)
    return scores_df.toPandas().set_index(CONTRACT_KEY).sort_index()


@pytest.fixture(scope="module")
def with_stored_model(spark, awkward, output, scores):
    def run_job(job, **options):
        return job(
            spark, awkward, output.path, stored_model="churn_boosted", **options
        ).toPandas()

    return run_job


def reference_riskiest_contracts(scores, cleaned, count):
    candidates = scores[(scores.split == "test") & (cleaned.active == 1)]
    return sorted(
        candidates.index, key=lambda ref: (-round(scores.p_churn[ref], 3), ref)
    )[:count]


def test_scores_all_cleaned_contracts_and_reports_metrics(scores, cleaned, output):
    test = scores[scores.split == "test"]
    assert scores.label.to_dict() == cleaned.terminated.to_dict()
    assert len(test) == -(-len(scores) // 5) and roc_auc(test.label, test.p_churn) > 0.6
    confusion = (
        read_report(output, "churn_boosted", "confusion")
        .where("split = 'test'")
        .first()
    )
    assert confusion.true_pos == (test.label & test.predicted).sum()
    assert read_report(output, "churn_boosted", "classes").count() == 10
    active = test[cleaned.active[test.index] == 1]
    assert read_report(output, "churn_boosted", "roc_auc") == {
        "test": pytest.approx(roc_auc(test.label, test.p_churn)),
        "active_test": pytest.approx(roc_auc(active.label, active.p_churn)),
    }


def test_retraining_reproduces_risk_ranking(spark, awkward, folder, scores, cleaned):
    top_risk = modelling.top_risk_contracts(
        spark, awkward, folder.path, count=20, learner=LEARNER
    )
    top_risk = top_risk.toPandas().sort_values("risk_rank")
    assert list(top_risk.contract_ref) == reference_riskiest_contracts(
        scores, cleaned, 20
    )
    assert list(top_risk.risk_rank) == list(range(1, 21))
    assert list(top_risk.premium_active_year) == list(
        cleaned.premium_active_year[top_risk.contract_ref]
    )
    assert set(FEATURES) <= set(read_table(folder / "top_risk_contracts").columns)


def test_cumulative_contributions_match_predicted_probability(
    with_stored_model, scores, cleaned
):
    steps = with_stored_model(modelling.risk_explanations, count=7)
    steps = steps.sort_values(["risk_rank", "position"])
    final_steps = steps[steps.position == len(FEATURES)]
    assert list(final_steps.contract_ref) == reference_riskiest_contracts(
        scores, cleaned, 7
    )
    assert list(1 / (1 + np.exp(-final_steps.running_total))) == pytest.approx(
        list(final_steps.probability), abs=5e-4
    )
    assert (
        steps.contribution.abs().groupby(steps.risk_rank).is_monotonic_decreasing.all()
    )


def test_any_contract_can_be_ranked_and_explained(with_stored_model, scores):
    ranked = with_stored_model(
        modelling.top_risk_contracts,
        count=10_000,
        active_only=False,
        held_out_only=False,
    )
    assert sorted(ranked.contract_ref) == list(scores.index)
    low_risk = list(ranked.contract_ref[-2:])
    explained = with_stored_model(modelling.risk_explanations, contract_refs=low_risk)
    assert explained.contract_ref.value_counts().to_dict() == dict.fromkeys(
        low_risk, len(FEATURES)
    )


def test_feature_importance_and_selection_match_attributions(
    with_stored_model, scores, output
):
    attributions = with_stored_model(modelling.tree_attributions)
    matrix = attributions.pivot(
        index=CONTRACT_KEY, columns="feature", values="contribution"
    )
    (base_value,) = set(attributions.base_value)
    assert np.allclose(
        base_value + matrix.sum(axis=1), np.log(scores.p_churn / scores.p_stay)
    )

    expected = matrix[scores.split == "train"].abs().mean()
    ranking = with_stored_model(modelling.global_importance).sort_values("position")
    assert dict(zip(ranking.feature, ranking.importance, strict=True)) == pytest.approx(
        dict(expected)
    )
    assert ranking.importance.is_monotonic_decreasing

    reduced = (
        with_stored_model(modelling.select_top_features)
        .set_index(CONTRACT_KEY)
        .sort_index()
    )
    assert set(reduced.kept_features) == {",".join(ranking.feature[:5])}
    assert (
        np.allclose(reduced.p_full, scores.p_churn)
        and reduced.p_reduced.between(0, 1).all()
    )
    assert read_table(output / "reduced_training_set").columns[3:] == list(
        ranking.feature[:5]
    )


def test_premium_at_risk_weights_active_premiums_by_churn_score(
    with_stored_model, scores, cleaned
):
    active = cleaned[(cleaned.active == 1) & (cleaned.terminated == 0)].join(
        scores.p_churn
    )
    at_risk = with_stored_model(modelling.premium_at_risk)
    assert set(at_risk.main_product_code) == set(active.main_product_code)
    assert at_risk.premium.sum() == active.premium_active_year.sum()
    expected_loss = active.p_churn @ active.premium_active_year.astype(float)
    assert at_risk.expected_loss.sum() == pytest.approx(expected_loss)
    assert at_risk.high_risk_contracts.sum() == (active.p_churn > 0.5).sum()


def test_tree_and_boosted_models_use_same_rows_and_split(
    spark, awkward, folder, scores
):
    tree = (
        modelling.churn_tree(spark, awkward, folder.path)
        .toPandas()
        .set_index(CONTRACT_KEY)
        .sort_index()
    )
    assert tree[["split", "label"]].equals(scores[["split", "label"]])
    assert sum(
        read_report(folder, "tree_structure", "importances").values()
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "job", [modelling.churn_forest, modelling.churn_tree, modelling.churn_svm]
)
def test_default_models_exceed_auc_threshold_on_large_test_set(spark, medium, job):
    test = job(spark, medium).where("split = 'test'").toPandas()
    assert len(test) > 1000 and roc_auc(test.label, test.iloc[:, -1]) > 0.8


def test_model_supports_one_hot_regions_and_product_attributes(spark, awkward, folder):
    features = [*ONE_HOT_CATEGORIES, "policy_age", "max_renewals"]
    experiment = Experiment(features=features, encoder="one_hot")
    modelling.churn_tree(
        spark, awkward, folder.path, name="wide", experiment=experiment
    )
    ranking = modelling.global_importance(
        spark, awkward, folder.path, stored_model="wide"
    )
    importance = dict(rows(ranking, "feature", "importance"))
    assert {"nation_region_Germany", "main_product_code_G007", "max_renewals"} <= set(
        importance
    )
    assert importance["policy_age"] > 0


def test_model_comparison_true_positives_match_boosted_model(
    spark, awkward, folder, scores
):
    settings = {"boosted": asdict(LEARNER), "forest": {"trees": 3}}
    results = modelling.churn_model_comparison(
        spark, awkward, folder.path, settings=settings
    )
    true_positives = results.toPandas().set_index(["target", "model", "split"]).true_pos
    test = scores[scores.split == "test"]
    assert len(true_positives) == 16
    assert (
        true_positives["terminated", "boosted", "test"]
        == (test.label & test.predicted).sum()
    )
    assert (
        len(read_report(folder, "churn_model_comparison", "fit_seconds")["terminated"])
        == 4
    )


def test_sweep_resamples_training_rows_of_chronological_split(spark, awkward, cleaned):
    splits = (
        run_reference_sql("churn_training_set", awkward)
        .to_pandas()
        .set_index(CONTRACT_KEY)
        .split
    )
    labels = cleaned.ds_terminated[splits.index[splits == "train"]]
    n_majority = (labels == 0).sum()
    n_minority = labels.sum()
    n_test = (splits == "test").sum()
    sweep = modelling.resampling_sweep(spark, awkward, factors=[2])
    assert rows(sweep, "method", "class0_rows", "class1_rows", "test_rows") == [
        ("over", n_majority, (n_majority + n_minority) // 2, n_test),
        ("under", (n_majority + n_minority) // 2, n_minority, n_test),
    ]


def test_grid_search_results_reload_without_source_data(spark, tiny, folder):
    grid = {"trees": [2], "max_depth": [1, None]}
    results = modelling.churn_grid_search(
        spark, tiny, folder.path, kind="forest", grid=grid, folds=2, score="accuracy"
    )
    assert results.columns == [
        *grid,
        "cv_accuracy",
        "best",
        "train_accuracy",
        "test_accuracy",
    ]
    assert rows(
        modelling.churn_grid_search(spark, "gone", folder.path, load=True)
    ) == rows(results)
    with pytest.raises(LookupError, match="churn_grid_search"):
        modelling.churn_grid_search(spark, tiny, folder.path, name="other", load=True)


def test_training_set_saves_reusable_feature_encoding(spark, awkward, folder, cleaned):
    experiment = Experiment(features=["nationality", "policy_age"], test_share=0.5)
    experiment = replace(experiment, target="ds_terminated", reasons=["10001"])
    encoded = preparation.churn_training_set(
        spark, awkward, folder.path, experiment=experiment, drop_unseen_countries=False
    )
    labels = (cleaned.terminated == 1) & (cleaned.termination_reason == "10001")
    assert dict(rows(encoded, CONTRACT_KEY, "label")) == labels.to_dict()
    encoding = FeatureEncoding.load((folder / "feature_encoding").current())
    reencoded = encoding.transform(
        spark.createDataFrame(run_reference_sql("clean_contracts", awkward))
    )
    assert rows(reencoded, CONTRACT_KEY, *encoding.features) == rows(
        encoded, CONTRACT_KEY, *encoding.features
    )


def test_one_hot_table_replaces_categories_with_indicator_columns(
    spark, awkward, folder
):
    summary = (
        preparation.one_hot_encode(spark, awkward, folder.path)
        .toPandas()
        .set_index(CONTRACT_KEY)
    )
    wide_df = read_table(folder / "one_hot_contracts")
    n_indicators = len(
        OneHotEncoder.load((folder / "one_hot_levels").current()).indicators()
    )
    assert [name for name, dtype in wide_df.dtypes if dtype == "string"] == [
        CONTRACT_KEY
    ]
    assert set(summary.dummy_columns) == {n_indicators}
    indicator_sums = (
        wide_df.toPandas().set_index(CONTRACT_KEY).iloc[:, -n_indicators:].sum(axis=1)
    )
    assert (
        indicator_sums.to_dict()
        == summary.filter(like="_hot").notna().sum(axis=1).to_dict()
    )


def test_one_hot_training_set_without_scaling_or_product_attributes(
    spark, tiny, folder
):
    experiment = replace(preparation.ONE_HOT, scale=False, split_by=None)
    long_df = preparation.churn_one_hot_training_set(
        spark, tiny, folder.path, experiment=experiment, product_attributes=False
    )
    wide_df = read_table(folder / "one_hot_training_set")
    assert long_df.where(
        "raw_value IS DISTINCT FROM scaled_value OR feature = 'max_age'"
    ).isEmpty()
    assert (
        tuple(wide_df.columns[4:])
        == FeatureEncoding.load(folder / "one_hot_encoding").features
    )
    assert long_df.count() == wide_df.count() * len(wide_df.columns[4:])


def test_each_contract_matches_only_its_assigned_tree_rule(spark, awkward, folder):
    long_df = run_reference_sql("churn_one_hot_training_set", awkward).to_pandas()
    values = long_df.pivot(
        index=CONTRACT_KEY, columns="feature", values="raw_value"
    ).fillna(0)
    assignments = modelling.churn_tree_rules(spark, awkward, folder.path).toPandas()
    for rule, group in assignments.groupby("rule"):
        conditions = [condition.rsplit(" ", 2) for condition in rule.split(" AND ")]
        masks = [
            (values[name] > float(threshold)) == (op == ">")
            for name, op, threshold in conditions
        ]
        train_labels = group.label[group.split == "train"]
        assert len(masks) <= 7 and set(values.index[np.all(masks, axis=0)]) == set(
            group[CONTRACT_KEY]
        )
        assert set(group.leaf_contracts) == {len(train_labels)}
        assert np.allclose(group.p_churn, train_labels.mean())
    assert (
        read_report(folder, "churn_tree_rules", "rules").count()
        == assignments.rule.nunique()
        > 10
    )


def test_forest_and_tree_attributions_include_unscaled_values(
    spark, awkward, folder, cleaned
):
    attributions = modelling.churn_model_attributions(
        spark, awkward, folder.path
    ).toPandas()
    grouped = attributions.groupby(["model", CONTRACT_KEY])
    assert len(attributions) == 2 * len(cleaned) * len(FEATURES)
    assert np.allclose(
        grouped.base_value.first() + grouped.contribution.sum(), grouped.p_churn.first()
    )
    tree = attributions[attributions.model == "tree"]
    values = tree.pivot(index=CONTRACT_KEY, columns="feature", values="feature_value")
    train_nationality = cleaned.nationality[
        tree[tree.split == "train"][CONTRACT_KEY].unique()
    ]
    frequencies = cleaned.nationality.map(
        train_nationality.value_counts(normalize=True)
    ).fillna(0)
    assert np.allclose(values.nationality, frequencies)
    assert np.allclose(values.insured_age, cleaned.insured_age, equal_nan=True)
    assert read_report(
        folder, "churn_model_attributions", "ranking"
    ).count() == 2 * len(FEATURES)


def test_stored_model_attributions_report_original_scores(with_stored_model, scores):
    attributions = with_stored_model(modelling.churn_model_attributions)
    assert np.allclose(
        attributions.groupby(CONTRACT_KEY).p_churn.first(), scores.p_churn
    )


def test_ensemble_search_saves_best_per_model_type_and_selects_one_winner(
    spark, tiny, folder
):
    grids = {
        "boosted": {"trees": [1, 3], "max_depth": [1, 2]},
        "forest": {"trees": [2, 4], "max_depth": [1, None]},
    }
    results = modelling.churn_ensemble_search(
        spark, tiny, folder.path, grids=grids
    ).toPandas()
    assert list(results.columns[:6]) == [
        "model",
        "trees",
        "max_depth",
        "cv_f1",
        "best",
        "winner",
    ]
    assert list(results.index[results.best]) == list(
        results.groupby("model").cv_f1.idxmax()
    )
    assert len(results) == 8 and list(results.index[results.winner]) == [
        results.cv_f1.idxmax()
    ]
    assert results.test_f1.notna().equals(results.best)
    assert modelling.model_store(folder).names() == ["best_boosted", "best_forest"]


def test_backtest_ranking_is_point_in_time_correct(spark, small, tmp_path):
    ranked = modelling.churn_backtest_scores(spark, small, learner=LEARNER).toPandas()
    ranked = ranked.sort_values(["p_churn", "contract_id"], ascending=[False, True])
    history = run_reference_sql("contract_history_backtest", small).to_pandas()
    labels = history[history.as_of == history.as_of.max()].set_index("contract_id")
    assert (
        ranked.set_index("contract_id").label.to_dict()
        == labels.terminated_next_year.to_dict()
    )
    assert list(ranked.risk_rank) == list(range(1, len(ranked) + 1))
    assert np.allclose(
        ranked.lift, ranked.label.expanding().mean() / ranked.label.mean()
    )
    assert np.allclose(ranked.auc, roc_auc(ranked.label, ranked.p_churn))

    # Overwrite data after the as-of date with dummy values to check for leakage.
    replacements = {
        "ledger": "if(posted_at >= '2022-07-01 00:00Z', 7, net_amount) AS net_amount",
        "policies": "if(notice_date >= '2022-07-01', NULL, notice_date) AS notice_date",
    }
    modified_dir = shutil.copytree(
        small, tmp_path / "later", copy_function=shutil.copyfile
    )
    for table, expr in replacements.items():
        modified = pa.table(
            connect_duckdb(small).sql(f"SELECT * REPLACE ({expr}) FROM {table}")
        )
        pq.write_table(modified, modified_dir / f"{table}.parquet")
    rescored = modelling.churn_backtest_scores(
        spark, str(modified_dir), learner=LEARNER
    )
    assert rows(rescored, "contract_id", "p_churn") == sorted(
        zip(ranked.contract_id, ranked.p_churn)
    )
    assert set(rows(rescored, "label", "lift", "auc")) == {(0, None, None)}
