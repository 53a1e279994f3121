"""Tests for churn models on synthetic contracts with a known churn signal."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from coverlens.churn.features import CONTRACT_KEY, TARGETS, Experiment
from coverlens.churn.learners import (
    Boosted,
    Forest,
    DecisionTreeLearner,
    create_learner,
)
from coverlens.churn.models import ModelStore, NotConverged, Study
from coverlens.functions.sql import assign
from coverlens.operators.metrics import accuracy
from coverlens.operators.support_vectors import SupportVector
from coverlens.session import run_in_parallel
from tests.support import make_df, roc_auc, rows

FEATURES = ("nationality", "insured_age", "premium_total", "expatriate", "paid")
EXPERIMENT = Experiment(features=FEATURES)
LEARNERS = {
    "boosted": Boosted(trees=5),
    "forest": Forest(trees=6, max_depth=4, features_per_split="all"),
    "tree": DecisionTreeLearner(max_depth=6),
    "svm": SupportVector(),
    "rbf": SupportVector("rbf", gamma=1.0),
    "poly": SupportVector("poly", gamma=1.0),
}


@pytest.fixture(scope="module")
def contracts(spark):
    """Generate contracts where churn is driven by age under 40 or nationality 'AA'.

    ``paid`` is constant and the remaining features are noise.
    """
    rng, records = np.random.default_rng(0), []
    for i in range(1500):
        age = int(rng.integers(18, 80))
        nationality = ["AA", "BB", "BB", "BB", None][i % 5]
        terminated = int(
            rng.random() < (0.85 if age < 40 or nationality == "AA" else 0.05)
        )
        reason = "10014" if age < 30 else "10001"
        features = (
            nationality,
            age if i % 50 else None,
            i * 7 % 1000,
            [
                True,
                False,
                None,
            ][i % 3],
            1,
        )
        records.append((f"p{i}", i % 2, terminated, reason, *features))
    return make_df(
        spark,
        "contract_ref string, active int, terminated int, termination_reason string, "
        "nationality string, insured_age int, premium_total decimal(28,2), expatriate boolean, "
        "paid int",
        records,
    )


@pytest.fixture(scope="module")
def study(contracts):
    return Study.prepare(contracts, EXPERIMENT)


@pytest.fixture(scope="module")
def models(spark, study):
    fitted = run_in_parallel(
        spark, [partial(study.fit, learner) for learner in LEARNERS.values()]
    )
    return dict(zip(LEARNERS, fitted, strict=True))


def outputs(scored_df):
    return rows(scored_df, CONTRACT_KEY, "predicted", scored_df.columns[-1])


@pytest.mark.parametrize("name", LEARNERS)
def test_each_model_type_learns_churn_signal(study, models, name):
    test = models[name].predict(study.encoded.where("split = 'test'")).toPandas()
    score, threshold = (test.margin, 0) if "margin" in test else (test.p_churn, 0.5)
    assert len(test) == 300 and roc_auc(test.label, score) > 0.8
    assert (test.predicted == (score > threshold)).all()
    assert "margin" in test or np.allclose(test.p_stay + test.p_churn, 1)


@pytest.mark.parametrize("name", ["boosted", "forest", "tree", "rbf"])
def test_reloaded_model_reproduces_scores_on_raw_contracts(
    contracts, study, models, folder, name
):
    ModelStore(folder).save(name, models[name])
    reloaded = ModelStore(folder).load(name)
    assert reloaded.learner == LEARNERS[name] and reloaded.record["train_rows"] == 1200
    expected = outputs(models[name].predict(study.encoded))
    assert outputs(reloaded.score(contracts)) == [
        pytest.approx(row) for row in expected
    ]


def test_unknown_model_error_lists_stored_models(models, folder):
    ModelStore(folder).save("monday", models["tree"])
    with pytest.raises(LookupError, match="'friday'.*Stored: monday"):
        ModelStore(folder).load("friday")


def test_fit_is_independent_of_test_rows_and_partitioning(study, models, request):
    request.getfixturevalue("as_on_a_cluster")
    overrides = {
        "terminated": "1 - terminated",
        "insured_age": "999",
        "nationality": "'AA'",
    }
    perturbed_df = assign(
        study.contracts,
        {c: f"if(split = 'test', {expr}, {c})" for c, expr in overrides.items()},
    )
    dataset = Study.prepare(
        perturbed_df.drop("split", "label").repartition(7), EXPERIMENT
    )
    refitted = dataset.fit(LEARNERS["forest"])
    assert outputs(refitted.predict(dataset.train)) == outputs(
        models["forest"].predict(study.train)
    )


def test_positive_class_weight_increases_mean_score(study, models):
    weighted = study.fit(replace(LEARNERS["boosted"], positive_weight=10))
    baseline_mean, weighted_mean = (
        model.predict(study.train).selectExpr("avg(p_churn)").first()[0]
        for model in (models["boosted"], weighted)
    )
    assert weighted_mean > baseline_mean + 0.05


@pytest.mark.parametrize("name", ["boosted", "tree", "svm"])
def test_model_trained_without_positive_labels_predicts_no_churn(study, name):
    model = study.fit(LEARNERS[name], study.train.where("label = 0"))
    assert {row[1] for row in outputs(model.predict(study.encoded))} == {0}


def test_tree_score_equals_leaf_churn_rate(study, models):
    leaf_rates = models["tree"].predict(study.train).groupBy("p_churn").avg("label")
    assert all(
        score == pytest.approx(churn_rate) for score, churn_rate in rows(leaf_rates)
    )
    assert next(iter(models["tree"].importances())) == "insured_age"
    assert "insured_age <=" in models["tree"].rules()[0]


def test_svm_records_convergence_and_warns_when_not_converged(study, models):
    assert all(models[name].record["converged"] for name in ("svm", "rbf", "poly"))
    with pytest.warns(NotConverged):
        assert not study.fit(SupportVector(max_iterations=2)).record["converged"]


def test_unscaled_tree_reports_thresholds_in_original_units(contracts):
    tree = Study.prepare(contracts, replace(EXPERIMENT, scale=False)).fit(
        DecisionTreeLearner(max_depth=1)
    )
    assert 37 < float(tree.rules()[0].strip(" If(insured_age<=)")) < 42


def test_rejects_invalid_settings():
    for leaky_feature in ("terminated", "active", "end_year", "end_month"):
        with pytest.raises(ValueError, match="define the label"):
            Experiment(features=["insured_age", leaky_feature])
    with pytest.raises(ValueError, match="boosted"):
        create_learner("network")
    with pytest.raises(ValueError, match="rbf"):
        SupportVector("sigmoid")


@pytest.mark.parametrize(("kernel", "tolerance"), [("poly", 1e-12), ("rbf", 0.05)])
def test_feature_map_approximates_kernel(spark, kernel, tolerance):
    x = np.random.default_rng(0).normal(size=(6, 3))
    df = make_df(spark, "a double, b double, c double", x.tolist())
    feature_map = SupportVector(kernel, gamma=0.3, waves=8000).mapped(df.columns)
    z = np.array([row[0] for row in df.select(feature_map).collect()])
    squared_distances = ((x[:, None] - x) ** 2).sum(axis=2)
    expected = (
        (0.3 * x @ x.T) ** 3 if kernel == "poly" else np.exp(-0.3 * squared_distances)
    )
    assert z @ z.T == pytest.approx(expected, abs=tolerance)


def test_truncated_ensemble_matches_equivalent_standalone_model(spark, study, models):
    def max_abs_diff(ensemble, truncation, reference):
        scored_df = reference.predict(study.encoded).select(
            "*", study.encoding.vector()
        )
        comparison_df = ensemble.node_table.with_probabilities(scored_df, [truncation])
        return comparison_df.selectExpr("max(abs(probabilities[0] - p_churn))").first()[
            0
        ]

    assert max_abs_diff(models["boosted"], (2, 3), study.fit(Boosted(trees=2))) < 1e-12
    assert max_abs_diff(models["forest"], (6, 4), models["forest"]) < 1e-12
    assert max_abs_diff(models["forest"], (3, 4), models["forest"]) > 0.01
    assert max_abs_diff(models["forest"], (6, 1), models["forest"]) > 0.01


@pytest.mark.parametrize("name", ["boosted", "forest", "tree"])
def test_fit_with_shared_data_layout_matches_standalone_fit(study, name):
    model = study.fit(LEARNERS[name], laid_out=study.laid_out(TARGETS))
    assert model.rules() == study.fit(LEARNERS[name]).rules()
