"""Tests for models with high-cardinality categorical features."""

import numpy as np
import pytest

from coverlens.churn.features import CONTRACT_KEY, Experiment, FeatureEncoding
from coverlens.churn.models import ModelStore, Study
from coverlens.operators.support_vectors import SupportVector
from tests.support import make_df, rows


def make_study(contracts_df, experiment):
    return Study.of(
        contracts_df, experiment, FeatureEncoding.fit(contracts_df, experiment)
    )


@pytest.mark.parametrize("kernel", ["poly", "rbf"])
def test_sparse_feature_map_approximates_kernel_of_dense_vectors(spark, kernel):
    rng = np.random.default_rng(0)
    sparse_indices = np.array([0, 7, 49_999, 2_000_000_000])
    dense = np.hstack([rng.random((600, 2)), rng.integers(2, size=(600, 4))])
    records = [
        (i, *x[:2].tolist(), sparse_indices[x[2:] == 1].tolist())
        for i, x in enumerate(dense)
    ]
    df = make_df(spark, "no int, a double, b double, hot array<int>", records)
    feature_map = (
        SupportVector(kernel, gamma=0.2, waves=2000)
        .mapped(["a", "b"], "hot")
        .alias("z")
    )
    single_partition, multi_partition = (
        np.stack(
            partitioned_df.select("no", feature_map)
            .toArrow()
            .sort_by("no")["z"]
            .to_numpy()
        )
        for partitioned_df in (df.repartition(1), df.repartition(3))
    )
    squared_distances = ((dense[:, None] - dense) ** 2).sum(axis=2)
    exact_kernel = (
        (0.2 * dense @ dense.T) ** 3
        if kernel == "poly"
        else np.exp(-0.2 * squared_distances)
    )
    np.testing.assert_allclose(single_partition, multi_partition, atol=1e-12)
    assert np.linalg.norm(
        single_partition @ single_partition.T - exact_kernel
    ) < 0.1 * np.linalg.norm(exact_kernel)


def test_model_with_50000_categories_fits_and_reloads(spark, folder):
    contracts_df = spark.range(150_000).selectExpr(
        f"string(id) AS {CONTRACT_KEY}",
        "string(id % 50000) AS broker",
        "int(id % 50000 % 3 = 0) AS label",
        "double(id % 7) AS insured_age",
        "if(id < 100000, 'train', 'test') AS split",
    )
    dataset = make_study(
        contracts_df, Experiment(features=["broker", "insured_age"], encoder="one_hot")
    )
    assert dataset.encoding.is_sparse and dataset.encoding.width == 50_000
    ModelStore(folder).save("wide", dataset.fit(SupportVector()))
    scored_df = (
        ModelStore(folder).load("wide").score(contracts_df.filter("split = 'test'"))
    )
    assert scored_df.filter("predicted = label").count() >= 49_999


def test_rbf_svm_learns_interaction_between_sparse_categorical_features(spark):
    contracts_df = spark.range(400).selectExpr(
        f"string(id) AS {CONTRACT_KEY}",
        "string(id % 2) AS broker",
        "string(id div 2 % 2) AS plan",
        "int((id + id div 2) % 2) AS label",
        "double(id % 7) AS insured_age",
        "'train' AS split",
    )
    experiment = Experiment(
        features=["broker", "plan", "insured_age"], encoder="sparse"
    )
    model = make_study(contracts_df, experiment).fit(SupportVector("rbf", gamma=1.0))
    assert rows(model.score(contracts_df), CONTRACT_KEY, "predicted") == rows(
        contracts_df, CONTRACT_KEY, "label"
    )
