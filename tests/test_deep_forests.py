"""Tests for table-backed forests, wide encodings, custom scalers and the retention worklist."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.feature import PCA, Normalizer, RobustScaler
from pyspark.ml.functions import vector_to_array

from coverlens.churn import learners
from coverlens.churn.features import FEATURES, CONTRACT_KEY, Experiment, FeatureEncoding
from coverlens.churn.learners import Forest
from coverlens.churn.models import Study
from coverlens.operators import encoding, shards, trees
from coverlens.operators.encoding import OneHotEncoder
from coverlens.operators.scaling import StageScaler, load_scaler
from coverlens.operators.vocabulary import HOT_LEVELS_COLUMN, Vocabulary
from coverlens.plans import modelling, preparation
from tests.support import assert_same_table, make_df, roc_auc, rows, run_reference_sql

EXPERIMENT = Experiment(
    features=("nationality", "insured_age", "premium_total", "paid")
)
DEEP_FOREST = Forest(trees=6, max_depth=None)


@pytest.fixture(scope="module")
def contracts(spark):
    """Generate contracts where churn is driven by age under 35 or nationality 'N3'.

    A third of the contracts have identical feature values.
    """
    base_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 1, id) AS no")
    return base_df.selectExpr(
        "concat('p', id) AS contract_ref",
        "'10014' AS termination_reason",
        "concat('N', no % 7) AS nationality",
        "int(18 + pmod(hash(no), 60)) AS insured_age",
        "no * 7 % 1000 AS premium_total",
        "1 AS paid",
        "int((insured_age < 35 OR nationality = 'N3') <> (id % 11 = 0)) AS terminated",
    )


@pytest.fixture(scope="module")
def study(contracts):
    return Study.prepare(contracts, EXPERIMENT)


@pytest.fixture(scope="module")
def forest(study):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(learners, "NODES_PER_GROVE", 3000)
        assert [batch.trees for batch in DEEP_FOREST.groves(720)] == [2, 2, 2]
        return study.fit(DEEP_FOREST)


def test_tree_batches_stay_within_node_limit_as_row_count_grows():
    forest = Forest(trees=600, max_depth=None)
    for n_rows in 10, 5_000, 200_000:
        batch_sizes = [batch.trees for batch in forest.groves(n_rows)]
        assert (
            sum(batch_sizes) == 600
            and max(batch_sizes) * 2 * n_rows <= learners.NODES_PER_GROVE
        )
    assert forest.is_deep and not Forest().is_deep


def test_vocabulary_encoding_matches_one_hot_encoding(spark):
    train_df = make_df(
        spark, "c string, d string", zip(["A", "rare", None, *"mmmmnnn"], "xyzxyzxyzX")
    )
    pairs = [("A", "X"), ("n", "x"), ("rare", "z"), ("new", "q"), (None, None)]
    test_df = make_df(spark, "c string, d string", pairs)
    options = {"fold_into": {"c": "XX"}, "rare_share": 0.3}
    dense, sparse = (
        cls.fit(train_df, ["c", "d"], **options) for cls in (OneHotEncoder, Vocabulary)
    )
    assert rows(sparse.names()) == list(enumerate(dense.indicators()))
    nonzero_indices = sorted(
        list(np.flatnonzero(row)) for row in rows(dense.transform(test_df))
    )
    assert (
        sorted(row[0] for row in sparse.transform(test_df).collect()) == nonzero_indices
    )
    restricted_df = sparse.restricted_to([0, 5]).transform(test_df)
    assert sorted(row[0] for row in restricted_df.collect()) == [
        [],
        [],
        [],
        [0],
        [0, 1],
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_high_cardinality_encoding_round_trips(spark, folder):
    train_df = spark.range(50_001).selectExpr(
        "format_string('Q%05d', id) product_code", "id AS paid"
    )
    experiment = Experiment(features=train_df.columns, encoder="one_hot", scale=False)
    FeatureEncoding.fit(train_df, experiment).save(folder)
    reloaded = FeatureEncoding.load(folder)
    encoded = reloaded.transform(train_df)
    assert reloaded.width == 50_001
    assert (
        encoded.where(
            f"{HOT_LEVELS_COLUMN} = if(paid = 0, array(), array(int(paid) - 1))"
        ).count()
        == 50_001
    )
    vector = encoded.where("paid = 777").select(reloaded.vector()).first()[0]
    assert (vector.size, list(vector.indices), list(vector.values)) == (
        50_001,
        [0, 777],
        [777, 1],
    )
    assert reloaded.describe([777])[777][0] == "product_code_Q00777"


@pytest.mark.parametrize(
    "job", [preparation.one_hot_encode, preparation.churn_one_hot_training_set]
)
def test_jobs_match_reference_above_one_hot_column_limit(spark, tiny, monkeypatch, job):
    monkeypatch.setattr(encoding, "MAX_ONE_HOT_COLUMNS", 2)
    assert_same_table(job(spark, tiny).toArrow(), run_reference_sql(job.__name__, tiny))


def test_stage_scaler_round_trips_and_rejects_dimension_changes(spark, folder):
    train_df = make_df(spark, "x int, y double", [(0, 4.0), (6, 4.0)])
    StageScaler.fit(Normalizer(), train_df, ["x", "y"]).save(folder)
    scaler = load_scaler(folder)
    test_df = make_df(spark, "x int, y double", [(None, 4.0), (5, 12.0)])
    assert rows(scaler.transform(test_df)) == [
        (None, 0.8),
        pytest.approx((5 / 13, 12 / 13)),
    ]
    assert rows(scaler.transform(test_df, fill_nulls=True))[1] == (0.6, 0.8)
    with pytest.raises(ValueError, match="one value for each"):
        StageScaler.fit(PCA(k=1), train_df, ["x", "y"])


def test_custom_scaler_is_fitted_on_training_rows_only(contracts):
    dataset = Study.prepare(
        contracts, EXPERIMENT, scaling=RobustScaler(withCentering=True)
    )
    ages = dataset.contracts.where("split = 'train'").toPandas().insured_age
    assert dataset.encoding.scaler.stages.stages[0].median[1] == ages.median()
    scaled = dataset.train.select(
        vector_to_array(dataset.encoding.vector())[1].alias("age")
    ).toPandas()
    assert scaled.age.median() == 0


def assert_valid_worklist(worklist, cleaned):
    active = cleaned[(cleaned.active == 1) & (cleaned.terminated == 0)].set_index(
        CONTRACT_KEY
    )
    premiums = worklist.set_index(CONTRACT_KEY).premium_active_year
    assert premiums.to_dict() == active.premium_active_year.to_dict()
    by_risk = worklist.sort_values(["p_churn", CONTRACT_KEY], ascending=[False, True])
    assert list(by_risk.risk_rank) == list(range(1, len(worklist) + 1))
    reconstructed_scores = worklist.filter(regex="contribution|base_value").sum(axis=1)
    assert np.allclose(reconstructed_scores, worklist.p_churn, rtol=0, atol=1e-9)


def test_worklist_uses_out_of_fold_predictions(spark, small, folder):
    cleaned = run_reference_sql("clean_contracts", small).to_pandas()
    build_worklist = partial(modelling.retention_worklist, spark, small, folder.path)
    worklist = build_worklist(learner=replace(DEEP_FOREST, trees=20)).toPandas()
    assert_valid_worklist(worklist, cleaned)
    contributions = spark.table("retention_contributions").toPandas()
    ranked = contributions.sort_values(
        ["contribution", "feature"], ascending=[False, True]
    )
    reasons = ranked.groupby(CONTRACT_KEY).feature.agg(list)
    assert len(contributions) == len(worklist) * len(FEATURES) and set(
        worklist.fold
    ) == {1, 2, 3}
    assert all(
        [r.reason1, r.reason2, r.reason3] == reasons[r[1]][:3]
        for r in worklist.itertuples()
    )
    assert worklist.fold_auc.between(0.65, 0.95).all()

    rescored = build_worklist(stored_model="retention_fold2").toPandas()
    assert_valid_worklist(rescored, cleaned)
    joined = worklist.merge(rescored, on=CONTRACT_KEY, suffixes=("", "_again"))
    held_out = joined[joined.fold == 2]
    in_sample = joined[joined.fold != 2]
    assert list(held_out.p_churn) == list(held_out.p_churn_again)
    assert in_sample.p_churn_again.mean() < 0.6 * in_sample.p_churn.mean()
    assert set(rows(spark.table("retention_worklist"), "fold")) == {(None,)}


def test_worklist_supports_sparse_encoding_and_custom_scaler(spark, awkward):
    worklist = modelling.retention_worklist(
        spark,
        awkward,
        experiment=Experiment(target="ds_terminated", encoder="sparse"),
        learner=DEEP_FOREST,
        folds=2,
        scaling=RobustScaler(),
    )
    assert_valid_worklist(
        worklist.toPandas(), run_reference_sql("clean_contracts", awkward).to_pandas()
    )
    assert (
        spark.table("retention_contributions")
        .where("feature LIKE 'product_code_%'")
        .count()
    )
